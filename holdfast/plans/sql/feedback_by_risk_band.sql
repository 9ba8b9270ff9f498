-- Each month's scored accounts by risk band and group, with the outcomes that the CRM reported.
WITH reported AS (
    SELECT * FROM checked_feedback WHERE ok
    QUALIFY row_number() OVER (PARTITION BY client_id, mois_liste ORDER BY groupe, resultat_3_mois) = 1
), scored AS (
    SELECT client_id, strftime(mois_liste, '%Y-%m') AS mois_liste, proba_churn AS p FROM stored_scores
)
SELECT mois_liste,
    ['Faible', 'Modéré', 'Élevé', 'Très élevé'][1 + (p >= 0.2)::INT + (p >= 0.4)::INT + (p >= 0.6)::INT]
        AS tranche_risque,
    coalesce(groupe, 'non_retenu') AS groupe, count(*) AS accounts, avg(p) AS mean_proba,
    count(*) FILTER (resultat_3_mois <> 'inconnu') AS known, count(*) FILTER (resultat_3_mois = 'parti') AS leavers,
    leavers / nullif(known, 0) AS churn_rate
FROM scored LEFT JOIN reported USING (client_id, mois_liste) GROUP BY 1, 2, 3
