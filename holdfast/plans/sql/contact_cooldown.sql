-- Each batch account's last earlier contact. A recent one holds it back, unless its case became more urgent.
WITH earlier AS (
    SELECT mois_lot, client_id, date_contact AS dernier_contact, gain_au_contact_eur,
        coalesce(evenement_critique, false) AS evenement_critique, risk * worth * 0.25 - 135 AS gain_eur
    FROM batch_risks JOIN contact_history USING (client_id) WHERE date_contact < mois_lot
)
SELECT *, dernier_contact > mois_lot - INTERVAL 2 MONTH AS recent,
    coalesce(gain_eur > 1.5 * gain_au_contact_eur, false) AS gain_rose,
    recent AND NOT gain_rose AND NOT evenement_critique AS held_back
FROM earlier
QUALIFY row_number() OVER (
    PARTITION BY mois_lot, client_id ORDER BY dernier_contact DESC, evenement_critique DESC,
    gain_au_contact_eur DESC NULLS LAST
) = 1
