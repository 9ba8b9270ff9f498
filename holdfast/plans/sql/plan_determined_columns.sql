-- Which columns take a single value per plan, and so add nothing to it.
SELECT column_name, max(n) AS max_values_per_plan, max(n) = 1 AS determined
FROM (
    SELECT column_name, count(DISTINCT cell) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (client_id))::VARCHAR FROM silver_accounts WHERE plan IS NOT NULL)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (plan))))
    GROUP BY column_name, plan
)
GROUP BY column_name
