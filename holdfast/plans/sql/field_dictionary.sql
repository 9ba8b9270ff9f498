-- The figures of the scoring service's data dictionary: ranges, categories, gaps and fill values.
WITH fields AS (
    SELECT column_name AS field_name, CASE WHEN kind = 'category' THEN shown ELSE '' END AS category, shown, num,
        avg((shown IS NULL)::INT) OVER (PARTITION BY column_name) AS missing_share
    FROM account_cells JOIN column_kinds USING (column_name, kind)
    WHERE outcome IS NOT NULL AND (is_input OR column_name = 'valeur_vie_client_eur')
), fills AS (
    SELECT variable AS field_name, median(num) AS fill_value FROM input_cells WHERE source = 'export' GROUP BY ALL
)
SELECT field_name, category, count(shown) AS accounts, missing_share, min(num) AS min_value,
    median(num) AS median_value, max(num) AS max_value, fill_value
FROM fields LEFT JOIN fills USING (field_name) WHERE category IS NOT NULL GROUP BY ALL
