-- The distinct inner deciles of each numeric variable over the labelled accounts.
SELECT variable, list_sort(list_distinct(list(edge)))[2:-2] AS edges
FROM (
    SELECT variable, step * (len(sorted) - 1) AS tenths, sorted[tenths // 10 + 1] AS below,
        below + (sorted[(tenths + 9) // 10 + 1] - below) * (tenths % 10 / 10) AS edge
    FROM (
        SELECT variable, list(num ORDER BY num) AS sorted, unnest(range(11)) AS step
        FROM watched_values WHERE source = 'export' AND num IS NOT NULL GROUP BY variable
    )
)
GROUP BY variable HAVING min(edge) < max(edge)
