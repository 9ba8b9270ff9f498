-- The columns of main_risk_factors that are not wording.
SELECT mois_lot, client_id,
    (row_number() OVER (PARTITION BY mois_lot, client_id ORDER BY abs(contribution) DESC, variable))::INTEGER
        AS position,
    variable, contribution
FROM contributions WHERE alias_modele = 'champion' AND source <> 'export' QUALIFY position <= 5
