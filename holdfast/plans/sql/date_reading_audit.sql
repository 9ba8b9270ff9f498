-- Count each delivery's date formats, and let the declared weekday show that day and month are not swapped.
WITH dates AS (
    SELECT source, max(dated) AS dated, max(txt) FILTER (kind = 'date') AS txt,
        lower(max(txt) FILTER (column_name = 'jour_souscription')) AS declared
    FROM cells GROUP BY source, row_id
), judged AS (
    SELECT *,
        CASE WHEN dated IS NULL THEN 'lost' WHEN txt LIKE '%-%' THEN 'iso' WHEN txt LIKE '%/%' THEN 'slash'
            ELSE 'text' END
            AS date_format,
        list_position(['lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi', 'dimanche'], declared)
            AS declared_day,
        CASE WHEN declared IS NOT NULL AND date_format <> 'text' AND day(dated) <= 12 AND day(dated) <> month(dated)
            THEN make_date(year(dated), day(dated), month(dated)) END AS swapped
    FROM dates WHERE txt IS NOT NULL
)
SELECT source, date_format, count(*) AS row_count, count(dated) FILTER (declared IS NOT NULL) AS comparable,
    count(*) FILTER (isodow(dated) = declared_day) AS agreeing, count(swapped) AS ambiguous,
    count(*) FILTER (isodow(swapped) = declared_day) AS agreeing_swapped
FROM judged GROUP BY ALL
