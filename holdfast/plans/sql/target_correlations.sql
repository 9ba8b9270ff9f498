-- Each numeric column's correlation with churn, flagging those too strong to be honest.
SELECT column_name AS variable, count(*) AS n, corr(num, outcome) AS correlation,
    CASE WHEN correlation > 0 THEN 'raises' ELSE 'lowers' END AS direction, abs(correlation) >= 0.1 AS notable,
    abs(correlation) >= 0.8 AS suspected_leak,
    CASE WHEN suspected_leak AND is_input THEN 'investigate' WHEN suspected_leak THEN 'known' END AS motive
FROM account_cells JOIN column_kinds USING (column_name)
WHERE outcome IS NOT NULL AND num IS NOT NULL AND column_name <> 'churn'
GROUP BY column_name, is_input HAVING min(num) < max(num) AND min(outcome) < max(outcome)
