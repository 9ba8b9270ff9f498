-- The columns of triggered_alerts that are not wording.
SELECT mois_lot, indicator
FROM monthly_monitoring_alerts
UNPIVOT (fired FOR indicator IN (drift_alert AS drift, missing_alert AS missing, volume_alert AS volume))
WHERE fired
