-- The categories of each batch that no labelled account has. They are watched, and never block.
SELECT mois_lot, column_name AS variable, shown AS category, count(*) AS accounts, count(*) / max(size) AS share,
    'watch' AS status
FROM (SELECT *, count(*) OVER (PARTITION BY source, column_name) AS size FROM account_cells) AS batch
WHERE source <> 'export' AND kind = 'category' AND shown IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM account_cells AS seen
    WHERE seen.outcome IS NOT NULL AND seen.column_name = batch.column_name AND lower(seen.shown) = lower(batch.shown)
)
GROUP BY ALL
