-- The figures that approx_ranking_metrics estimates.
WITH members AS (
    SELECT churn, proba, unnest(['all', 'secteur', 'pays', 'taille_entreprise']) AS variable,
        coalesce(unnest(['all', secteur, pays, taille_entreprise]), 'non renseigné') AS segment
    FROM scored_accounts
), placed AS (
    SELECT *, avg(churn) OVER (own ORDER BY proba DESC) AS precision_here,
        (rank() OVER (own ORDER BY proba) + count(*) OVER (own ORDER BY proba)) / 2 AS mean_rank
    FROM members WINDOW own AS (PARTITION BY variable, segment)
)
SELECT variable, segment, count(*) AS accounts, sum(churn)::BIGINT AS churners,
    CASE WHEN churners < accounts THEN avg(precision_here) FILTER (churn = 1) END AS average_precision,
    (avg(mean_rank) FILTER (churn = 1) - (churners + 1) / 2) / nullif(accounts - churners, 0) AS roc_auc
FROM placed GROUP BY variable, segment
