-- Whether a value's absence says something about churn: the rates with and without it, per column.
SELECT column_name, count(*) - count(shown) AS missing, avg(outcome) FILTER (shown IS NOT NULL) AS rate_present,
    avg(outcome) FILTER (shown IS NULL) AS rate_absent, avg(outcome) AS rate_overall,
    100 * (rate_absent - rate_present) AS gap_points
FROM account_cells WHERE outcome IS NOT NULL GROUP BY column_name HAVING missing >= 30
