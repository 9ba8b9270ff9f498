-- Each account's latest on-demand risk beside its risk in the latest batch, for the CRM's account page.
SELECT client_id, count(*) OVER account AS requests, request_id AS last_request_id, emis_le AS last_sent,
    probabilite AS last_risk, risk AS batch_risk
FROM request_answers JOIN (SELECT DISTINCT request_id, emis_le FROM score_requests) USING (request_id)
LEFT JOIN (SELECT * FROM batch_risks WHERE mois_lot = (SELECT max(mois_lot) FROM monthly_batches)) USING (client_id)
WHERE accepted AND client_id IS NOT NULL
WINDOW account AS (PARTITION BY client_id)
QUALIFY row_number() OVER (account ORDER BY emis_le DESC, request_id DESC) = 1
