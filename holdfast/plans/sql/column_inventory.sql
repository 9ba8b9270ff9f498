-- Gaps, cardinality and a verdict for every column of the raw export; an absent one is wholly missing.
SELECT column_name, coalesce(sum(copies) FILTER (txt IS NULL), 0)::BIGINT AS missing,
    100 * missing / sum(copies) AS missing_pct, count(DISTINCT cell) FILTER (txt IS NOT NULL) AS distinct_values,
    min(cell) FILTER (txt IS NOT NULL) AS example,
    CASE WHEN missing_pct > 50 THEN 'critical' WHEN missing_pct > 10 THEN 'watch'
        WHEN missing_pct > 0 THEN 'imputable' ELSE 'complete' END AS verdict,
    missing_pct <= 30 AS complete_enough
FROM cells WHERE source = 'export' GROUP BY column_name
