-- Whether gaps coincide with a plausible cause, such as no support delay where there was no ticket.
SELECT gap.column_name, cause, count(*) - count(gap.num) AS missing,
    avg((reason.num IS NOT DISTINCT FROM 0)::INT) FILTER (gap.num IS NULL) AS cause_share,
    avg((reason.num IS NOT DISTINCT FROM 0)::INT) AS base_share, cause_share > 1.5 * base_share AS structural
FROM (VALUES
    ('delai_reponse_support_h', 'tickets_support_90j'), ('csat', 'tickets_support_90j'),
    ('taux_adoption_pct', 'utilisateurs_actifs'), ('heures_usage_30j', 'connexions_30j')
) AS pairs (column_name, cause)
JOIN account_cells AS gap USING (column_name)
JOIN account_cells AS reason ON (reason.source, reason.client_id, reason.column_name) = (gap.source, gap.client_id,
    cause)
WHERE gap.source = 'export' GROUP BY gap.column_name, cause HAVING missing > 0
