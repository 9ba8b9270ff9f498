-- The raw rows of the export and of every batch.
SELECT 'export' AS source, * FROM account_export
UNION ALL BY NAME
SELECT strftime(mois_lot, '%Y-%m') AS source, * EXCLUDE (recu_le) FROM monthly_batches
