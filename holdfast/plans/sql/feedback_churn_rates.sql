-- The columns of field_feedback_efficacy that need no resampling.
WITH files AS (
    SELECT *, bool_and(ok) OVER (PARTITION BY mois_liste) AS accepted,
        CASE WHEN accepted THEN list_position(['reste', 'parti'], resultat_3_mois) - 1 END AS gone
    FROM checked_feedback
)
SELECT mois_liste, count(*) AS rows_read, count(*) FILTER (NOT ok) AS bad_rows, accepted,
    CASE WHEN accepted THEN count(gone) FILTER (groupe = 'contact') END AS contacted,
    CASE WHEN accepted THEN count(gone) FILTER (groupe = 'temoin') END AS controls,
    avg(gone) FILTER (groupe = 'contact') AS contact_churn, avg(gone) FILTER (groupe = 'temoin') AS control_churn,
    1 - contact_churn / nullif(control_churn, 0) AS efficacy
FROM files GROUP BY mois_liste, accepted
