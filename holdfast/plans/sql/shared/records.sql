-- The rows that still differ once read, each with one of its raw rows and the number of records of its id.
SELECT source, client_id, min(row_id) AS row_id, count(*) OVER (PARTITION BY source, client_id) AS of_id
FROM (
    SELECT source, row_id, max(txt) FILTER (column_name = 'client_id') AS client_id,
        list(
            CASE kind WHEN 'text' THEN txt WHEN 'category' THEN lower(txt) WHEN 'date' THEN dated::VARCHAR
            ELSE num::VARCHAR END ORDER BY column_name
        ) AS reading
    FROM cells WHERE source <> 'catalogue' GROUP BY source, row_id
)
GROUP BY source, client_id, reading
