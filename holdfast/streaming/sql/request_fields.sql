-- One row per distinct request and field, with whether the whole request is accepted.
WITH fields AS (
    SELECT request_id, column_name AS variable, kind, json_type(body, '$.' || column_name) AS json_kind,
        json_extract_string(body, '$.' || column_name) AS txt
    FROM (SELECT DISTINCT request_id, CASE WHEN json_valid(corps) THEN corps END AS body FROM score_requests)
    JOIN column_kinds ON is_input OR column_name = 'valeur_vie_client_eur'
), typed AS (
    SELECT *, trim(txt, ' ' || chr(9) || chr(10) || chr(13) || chr(160) || chr(8239)) AS trimmed,
        CASE WHEN kind <> 'category' AND (json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) THEN txt::DOUBLE END AS num
    FROM fields
)
SELECT request_id, variable, kind, num,
    CASE WHEN kind = 'category' AND trimmed NOT IN ('', 'NA', 'N/A', 'nan', 'NaN', 'NULL', 'null', 'None')
        THEN lower(trimmed) END AS category,
    bool_and(CASE WHEN txt IS NULL THEN variable <> 'valeur_vie_client_eur'
        WHEN kind = 'category' THEN json_kind = 'VARCHAR'
        ELSE num IS NOT NULL AND (kind = 'decimal' OR num = floor(num)) END) OVER (PARTITION BY request_id) AS accepted
FROM typed
