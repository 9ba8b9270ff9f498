-- Where the outcomes go before a retraining: out of the window, contacted, unknown, or kept.
WITH dated AS (
    SELECT *, mois_liste >= max(mois_liste) OVER () - INTERVAL 9 MONTH AS recent FROM current_entries
)
SELECT count(*) FILTER (NOT recent) AS out_of_window, count(*) FILTER (recent AND groupe = 'contact') AS contacted,
    count(*) FILTER (recent AND groupe <> 'contact' AND NOT known) AS "unknown", count(label) AS kept,
    count(label) FILTER (groupe = 'temoin') AS controls, avg(label) AS churn_rate
FROM dated LEFT JOIN retraining_set USING (client_id, mois_liste, groupe)
