-- One row per labelled or batch account and model variable, after rebuilding.
SELECT source, cell.mois_lot, client_id, column_name AS variable, kind, shown IS NULL AS was_null,
    coalesce(num, CASE column_name
        WHEN 'revenu_mensuel_recurrent_eur' THEN ruled_revenue WHEN 'taux_adoption_pct' THEN ruled_adoption END) AS num,
    CASE WHEN kind = 'category' THEN lower(shown) END AS category
FROM account_cells AS cell JOIN column_kinds USING (column_name, kind) JOIN typed_accounts USING (source, client_id)
WHERE is_input AND (source <> 'export' OR cell.outcome IS NOT NULL)
