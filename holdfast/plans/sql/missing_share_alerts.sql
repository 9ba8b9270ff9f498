-- Warn where a variable arrives empty more than twice as often as in training.
WITH shares AS (
    SELECT mois_lot, variable, count(*) FILTER (was_null) / count(*) AS share FROM input_cells GROUP BY ALL
)
SELECT batch.mois_lot, variable, known.share AS reference_share, batch.share AS batch_share,
    2 * known.share AS limit_share, batch.share > 2 * known.share AS alert
FROM shares AS batch JOIN shares AS known USING (variable) WHERE batch.mois_lot IS NOT NULL AND known.mois_lot IS NULL
