-- One row per account of each delivery, with its plan's attributes and what the two rebuilding rules give.
WITH numbers AS (
    SELECT * FROM (SELECT source, mois_lot, client_id, outcome, column_name, num FROM account_cells)
    PIVOT (max(num) FOR column_name IN (
        anciennete_mois, sieges_souscrits, utilisateurs_actifs, taux_adoption_pct, connexions_30j, heures_usage_30j,
        fonctionnalites_total, fonctionnalites_utilisees, nb_integrations, derniere_connexion_jours,
        tickets_support_90j, delai_reponse_support_h, csat, retards_paiement_12m, revenu_mensuel_recurrent_eur,
        sante_compte_fin_periode, valeur_vie_client_eur, churn))
), texts AS (
    SELECT * FROM (SELECT source, client_id, column_name, shown FROM account_cells)
    PIVOT (max(shown) FOR column_name IN (
        date_souscription, jour_souscription, secteur, pays, taille_entreprise, plan, couleur_theme_interface,
        code_datacenter, groupe_experimentation, commentaire_csm))
)
SELECT * EXCLUDE (plan_key),
    round_even((sieges_souscrits::BIGINT * prix_mensuel_par_siege_eur::DECIMAL(14, 6) * 100)::DOUBLE, 0) / 100
        AS ruled_revenue,
    CASE WHEN sieges_souscrits > 0 THEN round_even(1000 * utilisateurs_actifs / sieges_souscrits, 0) / 10 END
        AS ruled_adoption
FROM numbers JOIN texts USING (source, client_id) LEFT JOIN plans ON plan_key = lower(plan)
