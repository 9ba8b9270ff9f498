-- The PSI of each batch and variable.
SELECT mois_lot, variable, sum((batch - known) * ln(batch / known)) AS psi
FROM (SELECT *, greatest(share, 1e-6) AS batch, greatest(reference_share, 1e-6) AS known FROM bin_shares)
WHERE source <> 'export' AND share IS NOT NULL GROUP BY ALL
