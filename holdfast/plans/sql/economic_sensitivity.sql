-- How the profitable share and the list's worth move with the assumed efficacy and contact cost.
WITH judged AS (
    SELECT efficacy_pct, cost_pct, efficacy_pct / 100 AS u, 135 * cost_pct / 100 AS c, valeur_vie_client_eur AS v,
        coalesce(v > 0 AND proba > c / (c + u * v), false) AS pays, u * proba * v AS saved,
        row_number() OVER (PARTITION BY efficacy_pct, cost_pct ORDER BY proba * v DESC NULLS LAST, client_id) <= 140
            AS on_list
    FROM scored_accounts, (VALUES (15), (25), (40)) AS e (efficacy_pct), (VALUES (70), (100), (130)) AS k (cost_pct)
)
SELECT efficacy_pct, cost_pct, count(*) FILTER (pays) AS profitable, avg(pays::INT) AS profitable_share,
    count(*) FILTER (on_list) AS listed, coalesce(sum(saved) FILTER (on_list), 0) AS list_expected_value,
    count(*) FILTER (on_list AND pays) AS treated,
    coalesce(sum(saved - c) FILTER (on_list AND pays), 0) AS treated_net_value,
    listed AS common_with_first
FROM judged GROUP BY efficacy_pct, cost_pct
