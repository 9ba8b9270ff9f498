-- The recorded test scores with their three operating points.
SELECT scored_accounts.*, proba >= 0.5 AS half, treated AS business,
    count(*) OVER (ORDER BY proba) > (9 * (count(*) OVER () - 1) + 9) // 10 AS protocol
FROM scored_accounts JOIN expected_value_ranking USING (client_id)
