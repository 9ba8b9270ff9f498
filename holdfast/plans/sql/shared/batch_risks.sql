-- The champion's risk for each batch account.
SELECT * FROM risks WHERE alias_modele = 'champion' AND source <> 'export'
