-- The figures that approx_column_profile gives exactly, and the count that it estimates.
SELECT mois_lot, column_name AS variable, coalesce(sum(copies) FILTER (num IS NOT NULL), 0)::BIGINT AS n,
    sum(copies)::BIGINT - n AS nulls, min(num) AS min_value, max(num) AS max_value,
    count(DISTINCT num) AS distinct_values
FROM cells WHERE mois_lot IS NOT NULL AND kind IN ('integer', 'decimal') GROUP BY mois_lot, column_name
