-- Each account's usage ratios, and a flag for the accounts that are paid for but unused.
SELECT client_id, (utilisateurs_actifs = 0)::INTEGER AS compte_sans_utilisateur_actif,
    utilisateurs_actifs / nullif(sieges_souscrits, 0) AS taux_activation,
    fonctionnalites_utilisees / nullif(fonctionnalites_total, 0) AS taux_couverture_fonc,
    CASE WHEN utilisateurs_actifs = 0 THEN 0 ELSE heures_usage_30j / utilisateurs_actifs END AS usage_par_actif,
    CASE WHEN utilisateurs_actifs = 0 THEN 0 ELSE tickets_support_90j / utilisateurs_actifs END AS tickets_par_actif
FROM typed_accounts WHERE source = 'export'
