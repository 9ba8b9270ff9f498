-- Average precision by month and model version, on accounts whose outcome no contact has changed.
WITH placed AS (
    SELECT *, avg(gone::INT) OVER (PARTITION BY mois_liste, version_modele ORDER BY proba_churn DESC) AS precision_here
    FROM current_entries JOIN stored_scores USING (client_id, mois_liste) WHERE known AND groupe <> 'contact'
), measured AS (
    SELECT mois_liste, version_modele, count(*) AS accounts, count(*) FILTER (gone) AS leavers,
        CASE WHEN NOT bool_and(gone) THEN avg(precision_here) FILTER (gone) END AS average_precision,
        (SELECT average_precision FROM ranking_metrics) AS reference_ap
    FROM placed GROUP BY mois_liste, version_modele
)
SELECT *, 1 - average_precision / reference_ap AS relative_drop, coalesce(relative_drop > 0.15, false) AS alert
FROM measured
