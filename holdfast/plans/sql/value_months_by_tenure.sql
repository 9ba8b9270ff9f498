-- Lifetime value in months of revenue, for stayers and leavers in each quintile of tenure.
SELECT bucket, lower_edge, upper_edge,
    count(worth) FILTER (outcome = 0) AS stayers, count(worth) FILTER (outcome = 1) AS leavers,
    median(worth) FILTER (outcome = 0) AS stayer_months, median(worth) FILTER (outcome = 1) AS leaver_months
FROM quintile_members
JOIN (SELECT client_id, valeur_vie_client_eur / nullif(revenu_mensuel_recurrent_eur, 0) AS worth FROM silver_accounts)
    USING (client_id)
WHERE variable = 'anciennete_mois' GROUP BY ALL
