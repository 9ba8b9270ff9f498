-- The share of revenue and of lifetime value held by the largest 1%, 2%, ... 100% of the accounts.
SELECT variable, top_pct::INTEGER AS top_pct, len(sorted) * top_pct // 100 AS accounts,
    coalesce(list_sum(sorted[:accounts]), 0) AS amount, amount / nullif(list_sum(sorted), 0) AS share
FROM (
    SELECT column_name AS variable, unnest(range(1, 101)) AS top_pct,
        coalesce(list(num ORDER BY num DESC) FILTER (num IS NOT NULL), []) AS sorted
    FROM account_cells
    WHERE source = 'export' AND column_name IN ('revenu_mensuel_recurrent_eur', 'valeur_vie_client_eur')
    GROUP BY column_name
)
