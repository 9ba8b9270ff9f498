-- The protocol's six ranking and calibration metrics, exactly.
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY proba DESC, client_id) <= ceil(count(*) OVER () / 10) AS on_top,
        avg(churn) OVER (ORDER BY proba DESC) AS precision_here,
        rank() OVER (ORDER BY proba) + (count(*) OVER (PARTITION BY proba) - 1) / 2 AS mean_rank,
        avg(churn - proba) OVER (PARTITION BY len(list_filter(range(1, 10), lambda k: proba >= k / 10))) AS bin_gap
    FROM scored_accounts
)
SELECT count(*) AS accounts, sum(churn)::BIGINT AS churners,
    CASE WHEN churners < accounts THEN avg(precision_here) FILTER (churn = 1) END AS average_precision,
    (avg(mean_rank) FILTER (churn = 1) - (churners + 1) / 2) / nullif(accounts - churners, 0) AS roc_auc,
    sum(churn) FILTER (on_top) / greatest(churners, 1) AS top_recall, avg(churn) FILTER (on_top) AS top_precision,
    avg((proba - churn) ^ 2) AS brier, avg(abs(bin_gap)) AS calibration_error
FROM placed
