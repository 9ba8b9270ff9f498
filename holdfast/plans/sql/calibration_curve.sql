-- Announced probabilities against observed churn, in ten bins of equal width and ten of equal size.
WITH placed AS (
    SELECT *, rank() OVER (ORDER BY proba) - 1 AS smaller, count(*) OVER () AS n FROM scored_accounts
), binned AS (
    SELECT *, unnest(['uniform', 'quantile']) AS strategy,
        unnest([len(list_filter(range(1, 10), lambda k: k / 10 < proba)),
                len(list_filter(range(1, 10), lambda k: k * (n - 1) < 10 * smaller))])::INTEGER AS bin
    FROM placed
)
SELECT strategy, bin, count(*) AS accounts, avg(proba) AS mean_proba, avg(churn) AS churn_rate FROM binned GROUP BY ALL
