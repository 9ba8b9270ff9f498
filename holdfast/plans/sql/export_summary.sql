-- The cleaned export in one row: its size, incompleteness, heavy tails and the balance of the target.
WITH per_column AS (
    SELECT column_name, count(*) AS size, count(*) - count(shown) AS gaps,
        abs(avg(num) / nullif(median(num), 0)) AS skew,
        count(*) FILTER (outcome = 1) AS ones, count(*) FILTER (outcome = 0) AS zeros
    FROM account_cells WHERE source = 'export' GROUP BY column_name
)
SELECT max(size) AS accounts, (count(*) FILTER (gaps > 0))::INTEGER AS incomplete_columns,
    first(column_name ORDER BY gaps DESC, column_name) FILTER (gaps > 0) AS most_missing_column,
    (count(*) FILTER (skew > 2))::INTEGER AS skewed_columns, max(ones) AS churners, max(zeros) AS stayers,
    churners / nullif(churners + stayers, 0) AS churn_rate, stayers / greatest(churners, 1) AS stayers_per_churner,
    greatest(churners, stayers) / nullif(churners + stayers, 0) AS trivial_accuracy,
    CASE WHEN trivial_accuracy > 0.9 THEN 'severe' WHEN trivial_accuracy > 0.65 THEN 'moderate'
        WHEN trivial_accuracy >= 0 THEN 'balanced' END AS imbalance
FROM per_column
