-- Churn across the quintiles of each numeric input, and whether it moves in one direction.
SELECT * EXCLUDE (rates),
    CASE WHEN len(rates) < 3 THEN 'undetermined' WHEN rates = list_reverse_sort(rates) THEN 'decreasing'
        WHEN rates = list_sort(rates) THEN 'increasing' ELSE 'non_monotonic' END AS trend
FROM (
    SELECT variable, bucket, lower_edge, upper_edge, count(*) AS accounts, avg(outcome) AS churn_rate,
        list(avg(outcome)) OVER (
            PARTITION BY variable ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS rates
    FROM quintile_members GROUP BY variable, bucket, lower_edge, upper_edge
)
