-- Score and rank every batch that passes the data contract, and return its stored scores.
SELECT mois_lot, client_id, risk AS proba_churn, worth AS valeur_vie_client_eur,
    risk * worth * 0.25 AS valeur_esperee_eur,
    row_number() OVER (PARTITION BY mois_lot ORDER BY valeur_esperee_eur DESC NULLS LAST, client_id) AS rang,
    rang <= 140 AS a_traiter, version_modele
FROM batch_risks WHERE source IN (SELECT source FROM data_contract_checks WHERE overall <> 'blocking')
