-- Per delivery, variable and bin of either side: the delivery's accounts and share, and the export's share.
WITH counted AS (
    SELECT source, mois_lot, variable, count(*) AS accounts,
        CASE WHEN kind = 'category' THEN coalesce(category, '<manquant>')
            WHEN num IS NOT NULL THEN len(list_filter(edges, lambda edge: edge <= num))::VARCHAR END AS bin
    FROM watched_values LEFT JOIN decile_edges USING (variable) GROUP BY ALL
), known_bins AS (
    SELECT variable, unnest(range(len(edges) + 1))::VARCHAR AS bin FROM decile_edges
    UNION SELECT variable, bin FROM counted WHERE source = 'export'
), shares AS (
    SELECT source, mois_lot, variable, bin, sum(accounts)::BIGINT AS accounts,
        sum(accounts) / nullif(sum(sum(accounts)) OVER (PARTITION BY source, variable), 0) AS share
    FROM (
        SELECT * FROM counted
        UNION ALL BY NAME
        SELECT DISTINCT source, mois_lot, variable, known_bins.bin, 0 AS accounts
        FROM counted JOIN known_bins USING (variable)
    )
    WHERE bin IS NOT NULL GROUP BY source, mois_lot, variable, bin
)
SELECT *, coalesce(max(share) FILTER (source = 'export') OVER (PARTITION BY variable, bin), 0) AS reference_share
FROM shares
