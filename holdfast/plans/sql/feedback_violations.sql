-- The values that get a month's feedback rejected, by column, to be sent back to the CRM team.
SELECT mois_liste, column_name, value, count(*) AS row_count
FROM (
    SELECT mois_liste, unnest(['groupe', 'resultat_3_mois', 'motif']) AS column_name,
        unnest([groupe, resultat_3_mois, motif]) AS value, unnest([group_ok, result_ok, motive_ok]) AS listed
    FROM checked_feedback
)
WHERE NOT listed GROUP BY ALL
