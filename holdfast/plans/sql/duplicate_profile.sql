-- Account for every delivered row: exact repeat, repeat in another format, no id, conflict or account.
WITH written AS (
    SELECT source, sum(copies)::BIGINT AS rows_received, count(*) AS distinct_rows
    FROM cells WHERE column_name = 'client_id' GROUP BY source
), judged AS (
    SELECT *, CASE WHEN of_id > 1 THEN client_id END AS conflicting FROM records
)
SELECT source, rows_received, rows_received - distinct_rows AS exact_repeats,
    distinct_rows - count(*) AS format_repeats,
    count(*) - count(client_id) AS without_id, count(DISTINCT conflicting) AS conflict_ids,
    count(conflicting) AS conflict_records,
    nullif(array_to_string(list_sort(list_distinct(list(conflicting)))[:3], ','), '') AS conflict_examples,
    count(client_id) - count(conflicting) AS accounts
FROM judged JOIN written USING (source) GROUP BY source, rows_received, distinct_rows
