-- How many gaps each rebuilding rule fills, and its error against the median's where the truth is known.
WITH pairs AS (
    SELECT unnest(['revenu_mensuel_recurrent_eur', 'taux_adoption_pct']) AS column_name,
        unnest([revenu_mensuel_recurrent_eur, taux_adoption_pct]) AS observed,
        unnest([ruled_revenue, ruled_adoption]) AS ruled
    FROM typed_accounts WHERE source = 'export'
)
SELECT column_name, count(*) - count(observed) AS missing_before, count(ruled) FILTER (observed IS NULL) AS rebuilt,
    missing_before - rebuilt AS missing_after, max(abs(ruled - observed)) AS max_gap,
    median(abs(ruled - observed) / observed) FILTER (observed > 0) AS rule_error,
    median(abs(middle - observed) / observed) FILTER (observed > 0) AS median_fill_error
FROM (SELECT *, median(observed) OVER (PARTITION BY column_name) AS middle FROM pairs) GROUP BY column_name
