-- Each labelled account's quintile bucket for each numeric model variable, as received.
WITH known AS (
    SELECT client_id, outcome, column_name AS variable, num
    FROM account_cells JOIN column_kinds USING (column_name) WHERE is_input AND outcome IS NOT NULL AND num IS NOT NULL
), quintiles AS (
    SELECT variable, step * (len(sorted) - 1) AS fifths, sorted[fifths // 5 + 1] AS below,
        below + (sorted[(fifths + 4) // 5 + 1] - below) * (fifths % 5 / 5) AS edge
    FROM (SELECT variable, list(num ORDER BY num) AS sorted, unnest(range(6)) AS step FROM known GROUP BY variable)
)
SELECT client_id, outcome, variable,
    greatest(len(list_filter(edges, lambda edge: edge < num)), 1)::INTEGER AS bucket,
    edges[bucket] AS lower_edge, edges[bucket + 1] AS upper_edge
FROM known JOIN (SELECT variable, list_sort(list_distinct(list(edge))) AS edges FROM quintiles GROUP BY ALL)
    USING (variable)
WHERE len(edges) > 1
