-- Learn gap filling, scaling and indicators from the labelled accounts, save them, and encode every batch.
WITH learning AS (
    SELECT *, median(num) OVER (PARTITION BY variable) AS fill, count(*) OVER (PARTITION BY variable) AS size
    FROM input_cells WHERE source = 'export'
), scales AS (
    SELECT variable, fill, avg(coalesce(num, fill)) AS centre,
        coalesce(nullif(stddev_pop(coalesce(num, fill)), 0), 1) AS scale
    FROM learning GROUP BY ALL
), indicators AS (
    SELECT variable, coalesce(category, '<manquant>') AS seen,
        CASE WHEN 100 * count(*) >= max(size) THEN seen ELSE '<rare>' END AS indicator
    FROM learning GROUP BY variable, seen
), encoded AS (
    SELECT mois_lot, client_id, variable, indicator, (coalesce(num, fill) - centre) / scale AS standardised
    FROM (SELECT *, coalesce(category, '<manquant>') AS seen FROM input_cells WHERE source <> 'export')
    JOIN scales USING (variable) LEFT JOIN indicators USING (variable, seen)
)
SELECT * FROM (
    FROM (SELECT * EXCLUDE (standardised) FROM encoded)
    PIVOT (max(indicator) FOR variable IN (jour_souscription, secteur, taille_entreprise, plan))
) JOIN (
    FROM (SELECT * EXCLUDE (indicator) FROM encoded)
    PIVOT (max(standardised) FOR variable IN (
        anciennete_mois, sieges_souscrits, utilisateurs_actifs, taux_adoption_pct, connexions_30j, heures_usage_30j,
        fonctionnalites_utilisees, nb_integrations, derniere_connexion_jours, tickets_support_90j,
        delai_reponse_support_h, csat, retards_paiement_12m, revenu_mensuel_recurrent_eur))
) USING (mois_lot, client_id)
