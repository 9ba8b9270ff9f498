-- Each deployed model's risk for each labelled or batch account.
SELECT alias_modele, version_modele, source, mois_lot, client_id, outcome, valeur_vie_client_eur AS worth,
    base + total AS log_odds, 1 / (1 + exp(-(pente * log_odds + decalage))) AS risk
FROM (SELECT alias_modele, source, client_id, sum(contribution ORDER BY variable) AS total
FROM contributions GROUP BY ALL)
JOIN served_models USING (alias_modele) JOIN typed_accounts USING (source, client_id)
