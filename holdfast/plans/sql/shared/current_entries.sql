-- The entry that stands for each account and list month.
SELECT *, coalesce(resultat_3_mois IN ('reste', 'parti'), false) AS known, resultat_3_mois = 'parti' AS gone
FROM list_outcomes
QUALIFY row_number() OVER (PARTITION BY client_id, mois_liste ORDER BY saisi_le DESC, saisie_id DESC) = 1
