-- The columns of request_scoring_stream that are not wording.
WITH bodies AS (
    SELECT request_id, max(num) FILTER (variable = 'sieges_souscrits') AS seats,
        max(num) FILTER (variable = 'utilisateurs_actifs') AS active,
        max(num) FILTER (variable = 'valeur_vie_client_eur') AS worth,
        max(category) FILTER (variable = 'plan') AS plan_key
    FROM request_fields WHERE accepted GROUP BY request_id
), inputs AS (
    SELECT *, coalesce(num, CASE
        WHEN variable = 'revenu_mensuel_recurrent_eur'
            THEN round_even(seats * prix_mensuel_par_siege_eur * 100, 0) / 100
        WHEN variable = 'taux_adoption_pct' AND seats > 0 THEN round_even(1000 * active / seats, 0) / 10 END) AS given
    FROM request_fields JOIN bodies USING (request_id) LEFT JOIN plans USING (plan_key)
), parts AS (
    SELECT request_id, worth, version_modele, base, pente, decalage, variable,
        sum(CASE WHEN kind = 'category' THEN coefficient * ((category IS NOT DISTINCT
        FROM lower(modalite))::INT - centre)
            ELSE coefficient * (coalesce(given, remplacement) - centre) / echelle END) AS part
    FROM inputs JOIN model_terms USING (variable) WHERE alias_modele = 'champion' GROUP BY ALL
), answers AS (
    SELECT request_id, worth, version_modele, 1 / (1 + exp(-(pente * (base + sum(part)) + decalage))) AS p,
        array_to_string(list(variable || CASE WHEN part > 0 THEN '+' ELSE '-' END
        ORDER BY abs(part) DESC, variable)[:3], ',')
            AS reasons
    FROM parts GROUP BY request_id, worth, version_modele, base, pente, decalage
)
SELECT request_id, client_id, p IS NOT NULL AS accepted, p AS probabilite,
    ['Faible', 'Modéré', 'Élevé', 'Très élevé'][1 + (p >= 0.2)::INT + (p >= 0.4)::INT + (p >= 0.6)::INT]
        AS tranche_risque,
    p * worth * 0.25 - 135 AS gain_eur, reasons, version_modele AS modele
FROM (SELECT DISTINCT request_id, client_id FROM score_requests) LEFT JOIN answers USING (request_id)
