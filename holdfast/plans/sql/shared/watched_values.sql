-- The inputs and the champion's risk, as the variable `score`.
SELECT source, mois_lot, variable, kind, was_null, num, category FROM input_cells
UNION ALL
SELECT source, mois_lot, 'score', 'decimal', false, risk, NULL FROM risks WHERE alias_modele = 'champion'
