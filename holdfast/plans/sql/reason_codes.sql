-- The columns of reason_sentences that are not wording.
SELECT mois_lot, client_id,
    string_agg(variable || CASE WHEN contribution > 0 THEN '+' ELSE '-' END, ',' ORDER BY position) AS reasons
FROM strongest_contributions WHERE position <= 3 GROUP BY ALL
