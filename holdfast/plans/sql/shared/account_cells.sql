-- One row per account and column, as received. `shown` is the value as text, categories as labels.
SELECT cells.source, mois_lot, client_id, cells.column_name, kind, num,
    CASE kind WHEN 'text' THEN txt WHEN 'category' THEN label WHEN 'date' THEN dated::VARCHAR
        ELSE num::VARCHAR END AS shown,
    max(CASE WHEN cells.column_name = 'churn' AND num IN (0, 1) THEN num::INTEGER END)
        OVER (PARTITION BY row_id) AS outcome
FROM cells JOIN records USING (source, row_id)
LEFT JOIN spelling_counts AS spelt
    ON spelt.source = cells.source AND spelt.column_name = cells.column_name AND spelling = txt
WHERE of_id = 1 AND client_id IS NOT NULL
