-- Prioritise each batch with the finance team's values, matched by id, instead of the batch's own.
SELECT mois_lot, client_id, CASE WHEN n = 1 THEN 'ok' WHEN n > 1 THEN 'repeated' ELSE 'absent' END AS value_status,
    CASE WHEN n = 1 THEN amount END AS external_value, risk AS proba_churn,
    risk * external_value * 0.25 AS expected_value,
    row_number() OVER (PARTITION BY mois_lot ORDER BY expected_value DESC NULLS LAST, client_id) AS rang,
    rang <= 140 AS a_traiter
FROM batch_risks
LEFT JOIN (SELECT client_id, count(*) AS n, min(valeur_vie_client_eur) AS amount FROM account_values GROUP BY ALL)
    USING (client_id)
