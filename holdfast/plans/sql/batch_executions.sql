-- The ledger of the monthly job, without its fingerprints.
WITH delivered AS (
    SELECT source, mois_lot, count(*) AS rows_received FROM raw_rows WHERE source <> 'export' GROUP BY ALL
), blocked AS (
    SELECT source, string_agg(check_name, ',' ORDER BY check_name) AS checks
    FROM data_contract_checks WHERE status = 'blocking' GROUP BY source
)
SELECT mois_lot, CASE WHEN checks IS NULL THEN 'ok'
    ELSE 'blocked' END AS statut, coalesce(checks, '') AS blocking_checks,
    rows_received, count(client_id) AS nb_comptes_scores, count(*) FILTER (a_traiter) AS nb_comptes_a_traiter,
    coalesce(sum(valeur_esperee_eur) FILTER (a_traiter), 0) AS valeur_esperee_totale_eur,
    (SELECT version_modele FROM served_models WHERE alias_modele = 'champion') AS version_modele
FROM delivered LEFT JOIN blocked USING (source) LEFT JOIN monthly_batch_scoring USING (mois_lot)
GROUP BY mois_lot, checks, rows_received
