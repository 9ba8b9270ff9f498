-- Each batch's drift, missing-value and volume verdicts against the stored reference profile.
WITH drifts AS (
    SELECT mois_lot,
        (count(*) FILTER (psi > 0.25 AND variable IN
            ('derniere_connexion_jours', 'anciennete_mois', 'nb_integrations', 'tickets_support_90j')))::INTEGER
                AS key_drifts,
        (count(*) FILTER (psi > 0.1 AND variable <> 'score'))::INTEGER AS moderate_drifts,
        max(psi) FILTER (variable = 'score') AS score_psi
    FROM stability_indexes GROUP BY mois_lot
), gaps AS (
    SELECT mois_lot, coalesce(string_agg(variable, ',' ORDER BY variable) FILTER (alert), '') AS missing_variables
    FROM missing_share_alerts GROUP BY mois_lot
), volumes AS (
    SELECT mois_lot, least(count(*), 140) AS flagged FROM batch_risks GROUP BY mois_lot
)
SELECT drifts.*, coalesce(key_drifts >= 1 OR moderate_drifts >= 3 OR score_psi > 0.1, false) AS drift_alert,
    missing_variables, missing_variables <> '' AS missing_alert, volumes.flagged,
    abs(volumes.flagged - earlier.flagged) / earlier.flagged AS volume_gap,
    coalesce(volume_gap > 0.3, false) AS volume_alert
FROM drifts JOIN gaps USING (mois_lot) JOIN volumes USING (mois_lot)
LEFT JOIN volumes AS earlier ON earlier.mois_lot + INTERVAL 1 MONTH = drifts.mois_lot
