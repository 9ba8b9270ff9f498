-- Churn rates across categories, months of tenure and abandoned accounts, for segments of 30 or more.
WITH members AS (
    SELECT column_name AS variable, coalesce(num::BIGINT::VARCHAR, shown) AS segment, outcome
    FROM account_cells WHERE kind = 'category' OR column_name = 'anciennete_mois'
    UNION ALL
    SELECT 'abandoned', ['no', 'yes'][(num = 0)::INT + 1], outcome FROM account_cells
    WHERE column_name = 'utilisateurs_actifs'
)
SELECT variable, segment, count(outcome) AS accounts, sum(outcome)::BIGINT AS churners, avg(outcome) AS churn_rate,
    100 * (avg(outcome) - (SELECT avg(outcome) FROM members)) AS gap_points,
    100 * (max(avg(outcome)) OVER shown - min(avg(outcome)) OVER shown) AS spread_points
FROM members WHERE segment IS NOT NULL GROUP BY variable, segment HAVING accounts >= 30
WINDOW shown AS (PARTITION BY variable)
