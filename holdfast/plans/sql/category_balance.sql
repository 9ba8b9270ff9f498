-- How uneven each category column is, and how many of its categories are too rare to trust.
SELECT column_name AS variable, count(*) AS categories, first(shown ORDER BY n DESC, shown) AS most_frequent,
    max(n) AS most_frequent_count, first(shown ORDER BY n, shown) AS rarest, min(n) AS rarest_count,
    max(n) / min(n) AS ratio, count(*) FILTER (n < 50) AS rare_categories
FROM (
    SELECT column_name, shown, count(*) AS n
    FROM account_cells WHERE source = 'export' AND kind = 'category' AND shown IS NOT NULL GROUP BY ALL
)
GROUP BY column_name
