-- Keep one row per account and list month: its latest entry, however late or often entries arrive.
SELECT client_id, mois_liste, saisie_id, groupe, resultat_3_mois, mrr, pays, saisi_le FROM current_entries
