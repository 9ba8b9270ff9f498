-- The columns of quarterly_outcome_review that need no resampling.
WITH entries AS (
    SELECT *, date_trunc('quarter', mois_liste)::DATE AS quarter_start, groupe <> 'non_retenu' AS flagged,
        groupe <> 'contact' AND proba_churn IS NOT NULL AS judged,
        avg(gone::INT) OVER (PARTITION BY quarter_start, judged ORDER BY proba_churn DESC) AS precision_here
    FROM current_entries LEFT JOIN stored_scores USING (client_id, mois_liste) WHERE known
)
SELECT quarter_start, unnest(['coverage', 'segment_recall', 'retention', 'precision']) AS indicator,
    unnest([
        coalesce(sum(mrr) FILTER (gone AND flagged), 0) / nullif(sum(mrr) FILTER (gone), 0),
        avg(flagged::INT) FILTER (gone AND pays = 'Suisse'),
        1 - avg(gone::INT) FILTER (groupe = 'contact') / nullif(avg(gone::INT) FILTER (groupe = 'temoin'), 0),
        CASE WHEN bool_or(judged AND NOT gone) THEN avg(precision_here) FILTER (judged AND gone) END
    ]) AS observed,
    unnest([0.5, avg(flagged::INT) FILTER (gone), 0, (SELECT average_precision FROM ranking_metrics)]) AS baseline
FROM entries GROUP BY quarter_start
