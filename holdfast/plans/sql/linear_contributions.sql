-- Every batch account's log-odds, broken down exactly into one contribution per variable.
SELECT parts.*, log_odds, risk AS proba_churn
FROM (
    FROM (SELECT mois_lot, client_id, variable, contribution FROM contributions WHERE alias_modele = 'champion')
    PIVOT (max(contribution) FOR variable IN (
        jour_souscription, secteur, taille_entreprise, plan, anciennete_mois, sieges_souscrits, utilisateurs_actifs,
        taux_adoption_pct, connexions_30j, heures_usage_30j, fonctionnalites_utilisees, nb_integrations,
        derniere_connexion_jours, tickets_support_90j, delai_reponse_support_h, csat, retards_paiement_12m,
        revenu_mensuel_recurrent_eur))
) AS parts JOIN batch_risks USING (mois_lot, client_id)
