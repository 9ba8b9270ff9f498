-- Each month's bin shares and PSI against the labelled accounts.
SELECT mois_lot, variable, bin, accounts, share, reference_share, psi, coalesce(psi > 0.25, false) AS alert
FROM bin_shares LEFT JOIN stability_indexes USING (mois_lot, variable) WHERE source <> 'export' AND variable <> 'score'
