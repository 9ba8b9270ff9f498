-- The typed catalogue.
SELECT lower(max(txt) FILTER (column_name = 'plan')) AS plan_key,
    max(num) FILTER (column_name = 'prix_mensuel_par_siege_eur') AS prix_mensuel_par_siege_eur,
    (max(num) FILTER (column_name = 'fonctionnalites_incluses'))::BIGINT AS fonctionnalites_incluses,
    (max(num) FILTER (column_name = 'sla_reponse_h'))::BIGINT AS sla_reponse_h,
    (max(num) FILTER (column_name = 'quota_stockage_go'))::BIGINT AS quota_stockage_go,
    max(txt) FILTER (column_name = 'support_dedie') AS support_dedie
FROM cells WHERE source = 'catalogue' GROUP BY row_id
