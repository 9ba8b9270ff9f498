-- The shape of every numeric column, its Tukey fences and the weight of the values beyond them.
WITH known AS (
    SELECT column_name AS variable, num FROM account_cells WHERE source = 'export' AND num IS NOT NULL
), shapes AS (
    SELECT variable, count(*) AS n, min(num) AS min_value, quantile_cont(num, 0.25) AS q1, median(num) AS median_value,
        quantile_cont(num, 0.75) AS q3, max(num) AS max_value, avg(num) AS mean_value,
        mean_value / nullif(median_value, 0) AS mean_to_median,
        CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(num) END AS skewness,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM known GROUP BY variable
)
SELECT shapes.*, count(*) FILTER (num < lower_fence) AS below, count(*) FILTER (num > upper_fence) AS above,
    coalesce(sum(num) FILTER (num > upper_fence), 0) / nullif(sum(num), 0) AS above_total_share
FROM shapes JOIN known USING (variable) GROUP BY ALL
