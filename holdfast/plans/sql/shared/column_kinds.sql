-- How each column is read, which tables have it, and whether it is a model variable.
SELECT column_name, kind,
    origin = 'catalogue' OR column_name = 'plan' AS in_catalogue,
    origin <> 'catalogue' AS in_export,
    origin IN ('input', 'other') AS in_batch,
    origin = 'input' AS is_input
FROM (
    SELECT kind, origin, unnest(names) AS column_name
    FROM (VALUES
        ('text', 'other', ['client_id', 'groupe_experimentation', 'commentaire_csm']),
        ('date', 'other', ['date_souscription']),
        ('category', 'input', ['jour_souscription', 'secteur', 'taille_entreprise', 'plan']),
        ('category', 'other', ['pays', 'couleur_theme_interface', 'code_datacenter']),
        ('integer', 'input', ['anciennete_mois', 'sieges_souscrits', 'utilisateurs_actifs', 'connexions_30j',
            'fonctionnalites_utilisees', 'nb_integrations', 'derniere_connexion_jours', 'tickets_support_90j',
            'csat', 'retards_paiement_12m']),
        ('integer', 'other', ['fonctionnalites_total']),
        ('integer', 'outcome', ['sante_compte_fin_periode', 'churn']),
        ('decimal', 'input', ['taux_adoption_pct', 'heures_usage_30j', 'delai_reponse_support_h',
            'revenu_mensuel_recurrent_eur']),
        ('decimal', 'other', ['valeur_vie_client_eur']),
        ('decimal', 'catalogue', ['prix_mensuel_par_siege_eur']),
        ('integer', 'catalogue', ['fonctionnalites_incluses', 'sla_reponse_h', 'quota_stockage_go']),
        ('text', 'catalogue', ['support_dedie'])
    ) AS declared (kind, origin, names)
)
