-- Summarise the labelled accounts and their risks as bins and shares, and store that profile as JSON.
SELECT variable, bin, CASE WHEN bin <> '0' THEN edges[try_cast(bin AS INT)] END AS lower_edge,
    edges[try_cast(bin AS INT) + 1] AS upper_edge, share, missing_share
FROM bin_shares LEFT JOIN decile_edges USING (variable)
JOIN (SELECT source, variable, avg(was_null::INT) AS missing_share FROM watched_values GROUP BY ALL)
    USING (source, variable)
WHERE source = 'export'
