-- The data contract's status per delivery and check.
WITH checks AS (
    SELECT source,
        unnest(['conversion', 'unique_id', 'ranges', 'invariants', 'weekday', 'missing', 'target']) AS check_name
    FROM raw_rows GROUP BY source
), graded AS (
    SELECT source, check_name, 1 + coalesce(max(1 + blocking::INT), 0) AS grade,
        CASE WHEN check_name = 'missing' THEN count(affected) ELSE coalesce(sum(affected), 0) END::BIGINT AS violations
    FROM checks LEFT JOIN contract_findings USING (source, check_name)
    WHERE source = 'export' OR check_name <> 'target' GROUP BY source, check_name
)
SELECT source, check_name, violations, ['ok', 'watch', 'blocking'][grade] AS status,
    ['ok', 'watch', 'blocking'][max(grade) OVER (PARTITION BY source)] AS overall
FROM graded
