-- Every cell of every distinct raw row and of the catalogue: as written, trimmed, and as a number or a date.
WITH distinct_rows AS (
    SELECT row_number() OVER () AS row_id, *
    FROM (
        SELECT *, count(*) AS copies FROM raw_rows GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'catalogue' AS source, * FROM plan_catalogue
    )
), written AS (
    SELECT *, trim(cell, ' ' || chr(9) || chr(10) || chr(13) || chr(160) || chr(8239)) AS trimmed
    FROM distinct_rows
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source, mois_lot, copies))))
), texts AS (
    SELECT *,
        CASE WHEN trimmed NOT IN ('', 'NA', 'N/A', 'nan', 'NaN', 'NULL', 'null', 'None') THEN trimmed END AS txt,
        regexp_replace(txt, '[€% \x{A0}\x{202F}]', '', 'g') AS unsigned,
        replace(regexp_replace(unsigned, '([0-9])\p{L}+\.?$', '\1'), ',', '.') AS digits
    FROM written JOIN column_kinds USING (column_name)
    WHERE CASE source WHEN 'catalogue' THEN in_catalogue WHEN 'export' THEN in_export ELSE in_batch END
)
SELECT source, mois_lot, row_id, copies, column_name, kind, cell, txt,
    CASE
        WHEN digits IS NULL OR NOT regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN NULL
        WHEN kind = 'decimal' THEN coalesce(nullif(digits::DOUBLE, 0), 0)
        WHEN kind = 'integer' AND NOT regexp_matches(digits, '\.0*[1-9]') THEN try_cast(digits AS BIGINT)
    END AS num,
    CASE WHEN kind = 'date' AND regexp_matches(txt, '[0-9]{4}')
        THEN try_strptime(txt, ['%Y-%m-%d', '%d/%m/%Y', '%d %b %Y'])::DATE
    END AS dated
FROM texts
