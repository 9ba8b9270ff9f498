-- The contact rule on the labelled portfolio: its break-even thresholds, its reach and its worth.
WITH ruled AS (
    SELECT *, CASE WHEN worth > 0 THEN 135 / (135 + 0.25 * worth) END AS t,
        risk > t AND row_number() OVER (PARTITION BY worth > 0 ORDER BY risk * worth DESC, client_id) <= 140 AS chosen
    FROM risks WHERE alias_modele = 'champion' AND source = 'export'
)
SELECT count(*) AS accounts, avg(outcome) AS churn_rate, count(*) - count(t) AS unvalued, min(t) AS threshold_min,
    quantile_cont(t, 0.05) AS threshold_p05, quantile_cont(t, 0.25) AS threshold_p25, median(t) AS threshold_p50,
    quantile_cont(t, 0.75) AS threshold_p75, quantile_cont(t, 0.95) AS threshold_p95, max(t) AS threshold_max,
    threshold_p95 / threshold_p05 AS threshold_ratio, count(*) FILTER (risk > t) AS profitable,
    count(*) FILTER (chosen) AS treated, coalesce(sum(0.25 * risk * worth - 135) FILTER (chosen), 0)
        AS treated_net_value,
    avg(outcome) FILTER (chosen) AS treated_churn_rate
FROM ruled
