-- The columns of crm_contact_list that are neither wording nor drawn at random.
WITH judged AS (
    SELECT mois_lot, client_id, risk, version_modele, dernier_contact, risk * worth * 0.25 - 135 AS gain,
        row_number() OVER (PARTITION BY mois_lot ORDER BY gain DESC NULLS LAST, client_id) AS rang,
        round_even(140 * least(count(*) OVER (PARTITION BY mois_lot), 5000) / 5000, 0) AS capacity,
        CASE WHEN (worth > 0 AND risk > 135 / (135 + 0.25 * worth)) IS NOT TRUE THEN 'none'
            WHEN held_back THEN 'cooldown' END AS set_aside
    FROM batch_risks LEFT JOIN contact_cooldown USING (mois_lot, client_id)
)
SELECT mois_lot, client_id, rang,
    coalesce(set_aside, CASE WHEN row_number() OVER (PARTITION BY mois_lot, set_aside ORDER BY rang)
        <= round(capacity / 0.9)
        THEN 'selected' ELSE 'reserve' END) AS statut,
    ['Faible', 'Modéré', 'Élevé', 'Très élevé'][1 + (risk >= 0.2)::INT + (risk >= 0.4)::INT + (risk >= 0.6)::INT]
        AS tranche_risque,
    round_even(100 * risk, 0)::INTEGER AS proba_pct, gain AS gain_eur, dernier_contact, version_modele AS modele
FROM judged
