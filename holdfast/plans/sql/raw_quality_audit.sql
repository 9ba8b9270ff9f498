-- What cleaning has to repair in each delivery: per column and defect, the number of raw cells that have it.
WITH judged AS (
    SELECT cells.source, cells.column_name, cell, copies,
        unnest([
            'padded', 'null marker', 'byte-order mark', 'unreadable', 'decorated number', 'date not ISO',
            'other spelling'
        ]) AS defect,
        unnest([
            regexp_matches(cell, '^[ \t\r\n\x{A0}\x{202F}]|[ \t\r\n\x{A0}\x{202F}]$'),
            txt IS NULL,
            starts_with(cell, chr(65279)),
            kind IN ('integer', 'decimal', 'date') AND txt IS NOT NULL AND num IS NULL AND dated IS NULL,
            num IS NOT NULL AND NOT regexp_full_match(txt, '-?[0-9]+(\.[0-9]+)?'),
            dated IS NOT NULL AND NOT regexp_full_match(txt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'),
            txt <> label
        ]) AS found
    FROM cells LEFT JOIN spelling_counts AS spelt
        ON spelt.source = cells.source AND spelt.column_name = cells.column_name AND spelling = txt
    WHERE cells.source <> 'catalogue' AND cell IS NOT NULL
)
SELECT source, column_name, defect, sum(copies)::BIGINT AS cells, count(DISTINCT cell) AS variants
FROM judged WHERE found GROUP BY ALL
