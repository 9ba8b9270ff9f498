-- The accounts without holes, for reporting tools; never for training.
WITH own AS (
    SELECT *, count(shown) OVER (PARTITION BY column_name, shown) AS frequency
    FROM account_cells WHERE source = 'export'
), fills AS (
    SELECT column_name, median(num) AS middle, first(shown ORDER BY frequency DESC, shown) AS commonest
    FROM own GROUP BY column_name
), filled AS (
    SELECT client_id,
        map(list(column_name), list(coalesce(num, middle))) AS n,
        map(list(column_name), list(coalesce(shown, commonest, 'non renseigné'))) AS t,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (shown IS NULL), '') AS imputed
    FROM own JOIN fills USING (column_name) GROUP BY client_id
)
SELECT client_id, try_cast(t['date_souscription'] AS DATE) AS date_souscription,
    t['jour_souscription'] AS jour_souscription, t['secteur'] AS secteur, t['pays'] AS pays,
    t['taille_entreprise'] AS taille_entreprise, t['plan'] AS plan, n['anciennete_mois'] AS anciennete_mois,
    n['sieges_souscrits'] AS sieges_souscrits, n['utilisateurs_actifs'] AS utilisateurs_actifs,
    n['taux_adoption_pct'] AS taux_adoption_pct, n['connexions_30j'] AS connexions_30j,
    n['heures_usage_30j'] AS heures_usage_30j, n['fonctionnalites_total'] AS fonctionnalites_total,
    n['fonctionnalites_utilisees'] AS fonctionnalites_utilisees, n['nb_integrations'] AS nb_integrations,
    n['derniere_connexion_jours'] AS derniere_connexion_jours, n['tickets_support_90j'] AS tickets_support_90j,
    n['delai_reponse_support_h'] AS delai_reponse_support_h, n['csat'] AS csat,
    n['retards_paiement_12m'] AS retards_paiement_12m,
    n['revenu_mensuel_recurrent_eur'] AS revenu_mensuel_recurrent_eur,
    t['couleur_theme_interface'] AS couleur_theme_interface, t['code_datacenter'] AS code_datacenter,
    t['groupe_experimentation'] AS groupe_experimentation, t['commentaire_csm'] AS commentaire_csm,
    n['sante_compte_fin_periode'] AS sante_compte_fin_periode, n['valeur_vie_client_eur'] AS valeur_vie_client_eur,
    n['churn'] AS churn, imputed
FROM filled
