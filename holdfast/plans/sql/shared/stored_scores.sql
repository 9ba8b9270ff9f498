-- Each account's last score of each month.
SELECT *, date_trunc('month', make_timestamp(epoch_us(date_scoring)))::DATE AS mois_liste
FROM score_history
QUALIFY row_number() OVER (PARTITION BY client_id, mois_liste ORDER BY date_scoring DESC, id DESC) = 1
