-- Each deployed model's contribution of each variable to each account's log-odds.
SELECT alias_modele, source, mois_lot, client_id, variable,
    sum(CASE WHEN kind = 'category' THEN coefficient * ((category IS NOT DISTINCT FROM lower(modalite))::INT - centre)
        ELSE coefficient * (coalesce(num, remplacement) - centre) / echelle END ORDER BY modalite) AS contribution
FROM input_cells JOIN model_terms USING (variable)
GROUP BY ALL
