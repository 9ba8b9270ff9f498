-- The pairs of numeric columns that say nearly the same thing, exact and rescaled copies included.
WITH numbers AS (
    SELECT client_id, column_name, num FROM account_cells
    WHERE source = 'export' AND kind IN ('integer', 'decimal') AND column_name <> 'churn'
    UNION ALL
    SELECT * FROM (
        SELECT usage_ratios.*, prix_mensuel_par_siege_eur, fonctionnalites_incluses, sla_reponse_h, quota_stockage_go
        FROM usage_ratios JOIN silver_accounts USING (client_id)
    ) UNPIVOT INCLUDE NULLS (num FOR column_name IN (COLUMNS(* EXCLUDE (client_id))))
)
SELECT a.column_name AS variable_a, b.column_name AS variable_b, count(a.num + b.num) AS n,
    corr(a.num, b.num) AS correlation, abs(correlation) > 0.999 AS rescaled_copy,
    bool_and(a.num IS NOT DISTINCT FROM b.num) AS identical
FROM numbers AS a JOIN numbers AS b ON a.client_id = b.client_id AND a.column_name < b.column_name
GROUP BY variable_a, variable_b HAVING isfinite(correlation) AND abs(correlation) >= 0.8
