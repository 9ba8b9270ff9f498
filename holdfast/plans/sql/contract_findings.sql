-- The columns behind every failed contract check, with the number of cells or accounts affected.
WITH offenders AS (
    SELECT source, 'conversion' AS check_name, column_name FROM cells
    WHERE kind IN ('integer', 'decimal', 'date') AND txt IS NOT NULL AND num IS NULL AND dated IS NULL
    UNION ALL SELECT source, 'unique_id', 'client_id' FROM records
    WHERE of_id > 1 AND client_id IS NOT NULL GROUP BY source, client_id
    UNION ALL SELECT source, 'ranges', column_name FROM account_cells
    WHERE CASE column_name WHEN 'taux_adoption_pct' THEN num NOT BETWEEN 0 AND 100
        WHEN 'csat' THEN num NOT BETWEEN 1 AND 5
        ELSE num < 0 AND column_name NOT IN ('churn', 'sante_compte_fin_periode') END
    UNION ALL SELECT source, 'invariants', 'utilisateurs_actifs' FROM typed_accounts
    WHERE utilisateurs_actifs > sieges_souscrits
    UNION ALL SELECT source, 'invariants', 'fonctionnalites_utilisees' FROM typed_accounts
    WHERE fonctionnalites_utilisees > fonctionnalites_total
    UNION ALL SELECT source, 'invariants', 'taux_adoption_pct' FROM typed_accounts
    WHERE sieges_souscrits > 0 AND abs(taux_adoption_pct - 100 * utilisateurs_actifs / sieges_souscrits) > 0.5
    UNION ALL SELECT source, 'weekday', 'date_souscription' FROM typed_accounts
    WHERE ['lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi', 'dimanche'][isodow(date_souscription::DATE)]
        <> lower(jour_souscription)
    UNION ALL SELECT source, 'target', 'churn' FROM typed_accounts WHERE source = 'export' AND outcome IS NULL
)
SELECT *, count(*) AS affected, true AS blocking FROM offenders GROUP BY ALL
UNION ALL
SELECT source, 'missing', column_name, count(*) - count(shown) AS gaps, 2 * gaps > count(*)
FROM account_cells WHERE column_name <> 'commentaire_csm' GROUP BY source, column_name HAVING 10 * gaps > count(*)
