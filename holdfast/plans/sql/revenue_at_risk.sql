-- The monthly revenue exposed to churn, the part that each list covers, and what contacts would preserve.
SELECT operating_point, count(*) FILTER (flag) AS flagged, coalesce(sum(mrr_eur), 0) AS total,
    coalesce(sum(mrr_eur * churn), 0) AS exposed, coalesce(sum(mrr_eur * churn) FILTER (flag), 0) AS covered,
    covered * 0.25 AS preserved, exposed / nullif(total, 0) AS exposed_share,
    covered / nullif(exposed, 0) AS covered_share
FROM flagged_scores UNPIVOT (flag FOR operating_point IN (protocol, business)) GROUP BY operating_point
