-- How far every input of every batch has moved from the labelled accounts: PSI and the exact KS test.
WITH batches AS (
    SELECT DISTINCT mois_lot, variable FROM input_cells WHERE source <> 'export'
), steps AS (
    SELECT batches.mois_lot, batches.variable,
        count(*) FILTER (source = 'export') OVER sides AS n, count(*) FILTER (source <> 'export') OVER sides AS m,
        count(*) FILTER (source = 'export') OVER (sides ORDER BY num) / nullif(n, 0)
            - count(*) FILTER (source <> 'export') OVER (sides ORDER BY num) / nullif(m, 0) AS gap
    FROM batches JOIN input_cells USING (variable)
    WHERE num IS NOT NULL AND (source = 'export' OR input_cells.mois_lot = batches.mois_lot)
    WINDOW sides AS (PARTITION BY batches.mois_lot, batches.variable)
), tests AS (
    SELECT mois_lot, variable, max(abs(gap)) AS ks, ks * sqrt(max(n * m / (n + m))) AS scaled FROM steps GROUP BY ALL
)
SELECT mois_lot, variable, psi, coalesce(psi > 0.25, false) AS alert, ks,
    round(CASE WHEN scaled < 0.05 THEN 1
        ELSE 2 * list_sum(list_transform(range(1, 200), lambda k: (-1) ^ (k - 1) * exp(-2 * (k * scaled) ^ 2))) END, 4)
            AS ks_p
FROM batches LEFT JOIN stability_indexes USING (mois_lot, variable) LEFT JOIN tests USING (mois_lot, variable)
