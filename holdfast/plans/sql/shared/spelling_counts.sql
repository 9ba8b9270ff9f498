-- Every spelling of every category of each delivery, with the category's label.
SELECT *,
    first(spelling) OVER (category ORDER BY row_count DESC, spelling) AS label,
    count(*) OVER category AS spellings
FROM (
    SELECT source, column_name, txt AS spelling, count(*) AS row_count
    FROM cells WHERE kind = 'category' AND txt IS NOT NULL GROUP BY ALL
)
WINDOW category AS (PARTITION BY source, column_name, lower(spelling))
