-- The rows and columns at the bronze, silver and gold levels, and the rows that each level drops.
SELECT level, row_count, column_count, coalesce(lag(row_count) OVER (ORDER BY step) - row_count, 0) AS rows_dropped
FROM (
    SELECT 1 AS step, 'bronze' AS level, count(*) AS row_count, 29 AS column_count FROM account_export
    UNION ALL SELECT 2, 'silver', count(*), 34 FROM silver_accounts
    UNION ALL SELECT 3, 'gold', count(*), 20 FROM training_set_build
)
