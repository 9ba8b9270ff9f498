-- The number of listed accounts from month to month, with a warning where it jumps.
WITH lists AS (
    SELECT mois_liste, count(*) AS accounts, count(*) FILTER (groupe IN ('contact', 'temoin')) AS flagged
    FROM current_entries GROUP BY mois_liste
)
SELECT lists.*, earlier.flagged AS previous_flagged,
    abs(lists.flagged - earlier.flagged) / nullif(earlier.flagged, 0) AS gap,
    coalesce(gap > 0.3, false) AS alert
FROM lists LEFT JOIN lists AS earlier ON earlier.mois_liste + INTERVAL 1 MONTH = lists.mois_liste
