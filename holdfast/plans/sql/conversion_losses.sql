-- Per delivery and converted column: the values that are present but would vanish when typed.
SELECT source, column_name, count(txt) AS present, count(gone) AS lost,
    nullif(array_to_string(list_sort(list_distinct(list(gone)))[:3], ' | '), '') AS examples
FROM (SELECT *, CASE WHEN num IS NULL AND dated IS NULL THEN txt END AS gone FROM cells)
WHERE source <> 'catalogue' AND kind IN ('integer', 'decimal', 'date') GROUP BY ALL
