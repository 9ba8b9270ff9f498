-- The most recent, highest-priority scores of `score_history`.
SELECT (row_number() OVER (ORDER BY date_scoring DESC, rang))::INTEGER AS position, *
FROM (
    SELECT id, date_scoring, client_id, proba_churn, valeur_vie_client_eur,
        proba_churn * valeur_vie_client_eur * 0.25 AS valeur_esperee_eur,
        row_number() OVER (PARTITION BY date_scoring ORDER BY valeur_esperee_eur DESC NULLS LAST, client_id, id)
            AS rang,
        version_modele
    FROM score_history
)
QUALIFY position <= 500
