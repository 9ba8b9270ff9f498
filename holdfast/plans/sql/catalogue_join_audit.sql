-- How many rows of each delivery a join to the catalogue would lose, on the raw and the normalised plan.
WITH tried AS (
    SELECT source, CASE WHEN txt IS NULL THEN 0 ELSE copies END AS copies, unnest(['raw', 'normalised']) AS method,
        unnest([cell IN (SELECT plan FROM plan_catalogue), lower(txt) IN (SELECT plan_key FROM plans)]) AS found
    FROM cells WHERE column_name = 'plan' AND source <> 'catalogue'
), counted AS (
    SELECT source, method, sum(copies)::BIGINT AS row_count, coalesce(sum(copies) FILTER (found), 0)::BIGINT AS hits
    FROM tried GROUP BY ALL
)
SELECT source, method, row_count, hits AS matched, row_count - hits AS unmatched,
    hits / nullif(row_count, 0) AS match_rate
FROM counted
