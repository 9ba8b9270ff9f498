-- The outcomes that a retraining may learn from: of the last twelve months, not contacted, and known.
SELECT client_id, mois_liste, groupe, gone::INTEGER AS label FROM current_entries
WHERE known AND groupe <> 'contact' AND mois_liste >= (SELECT max(mois_liste) FROM list_outcomes) - INTERVAL 9 MONTH
