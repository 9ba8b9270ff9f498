-- Whether to retrain in each month, on schedule or after confirmed drift, and on how many rows.
WITH reviewed AS (
    SELECT mois_lot,
        datediff('month', (SELECT date_entrainement FROM served_models WHERE alias_modele = 'champion'),
            mois_lot)::INTEGER
            AS months_elapsed,
        coalesce(string_agg(DISTINCT indicateur, ',' ORDER BY indicateur) FILTER (qualification = 'dérive réelle'), '')
            AS real_drift,
        coalesce(string_agg(DISTINCT indicateur, ','
        ORDER BY indicateur) FILTER (qualification = 'incident de collecte'), '')
            AS incidents
    FROM (SELECT DISTINCT mois_lot FROM monthly_batches) LEFT JOIN alert_reviews ON mois = mois_lot GROUP BY mois_lot
)
SELECT reviewed.*, months_elapsed >= 3 OR real_drift <> '' AS retrain, count(gone) AS eligible_rows,
    avg(gone::INT) AS eligible_churn_rate
FROM reviewed LEFT JOIN current_entries
    ON known AND groupe <> 'contact' AND mois_liste >= mois_lot - INTERVAL 12 MONTH AND mois_liste < mois_lot
GROUP BY ALL
