-- Build the gold table: one row per labelled account with its 18 inputs.
SELECT client_id, jour_souscription, secteur, taille_entreprise, plan, anciennete_mois, sieges_souscrits,
    utilisateurs_actifs, coalesce(taux_adoption_pct, ruled_adoption) AS taux_adoption_pct, connexions_30j,
    heures_usage_30j, fonctionnalites_utilisees, nb_integrations, derniere_connexion_jours, tickets_support_90j,
    delai_reponse_support_h, csat, retards_paiement_12m,
    coalesce(revenu_mensuel_recurrent_eur, ruled_revenue) AS revenu_mensuel_recurrent_eur, outcome AS churn
FROM typed_accounts WHERE outcome IS NOT NULL
