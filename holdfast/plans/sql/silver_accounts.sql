-- One typed row per account of the export, with category labels and its plan's attributes.
SELECT client_id, date_souscription::DATE AS date_souscription, jour_souscription, secteur, pays, taille_entreprise,
    plan,
    anciennete_mois::BIGINT AS anciennete_mois, sieges_souscrits::BIGINT AS sieges_souscrits,
    utilisateurs_actifs::BIGINT AS utilisateurs_actifs, taux_adoption_pct, connexions_30j::BIGINT AS connexions_30j,
    heures_usage_30j, fonctionnalites_total::BIGINT AS fonctionnalites_total,
    fonctionnalites_utilisees::BIGINT AS fonctionnalites_utilisees, nb_integrations::BIGINT AS nb_integrations,
    derniere_connexion_jours::BIGINT AS derniere_connexion_jours, tickets_support_90j::BIGINT AS tickets_support_90j,
    delai_reponse_support_h, csat::BIGINT AS csat, retards_paiement_12m::BIGINT AS retards_paiement_12m,
    revenu_mensuel_recurrent_eur, couleur_theme_interface, code_datacenter, groupe_experimentation, commentaire_csm,
    sante_compte_fin_periode::BIGINT AS sante_compte_fin_periode, valeur_vie_client_eur, churn::BIGINT AS churn,
    prix_mensuel_par_siege_eur, fonctionnalites_incluses, sla_reponse_h, quota_stockage_go, support_dedie
FROM typed_accounts WHERE source = 'export'
