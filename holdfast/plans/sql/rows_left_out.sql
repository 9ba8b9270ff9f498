-- The raw export rows that give no labelled account, each with its reason and without its comment.
WITH keyed AS (
    SELECT account_export.* EXCLUDE (commentaire_csm), txt AS id
    FROM account_export LEFT JOIN (SELECT DISTINCT cell, txt FROM cells WHERE column_name = 'client_id')
        ON cell = client_id
)
SELECT * EXCLUDE (id),
    CASE WHEN id IS NULL THEN 'no id'
        WHEN id IN (SELECT client_id FROM silver_accounts) THEN 'churn is not 0 or 1'
        ELSE 'id with differing records' END AS reason
FROM keyed ANTI JOIN training_set_build ON training_set_build.client_id = id
