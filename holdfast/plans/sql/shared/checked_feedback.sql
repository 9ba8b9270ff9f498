-- The dated feedback rows, and whether each of three columns keeps to its closed list.
SELECT *, coalesce(groupe IN ('contact', 'temoin'), false) AS group_ok,
    coalesce(resultat_3_mois IN ('reste', 'parti', 'inconnu'), false) AS result_ok,
    coalesce(motif IN ('prix', 'fonctionnalites', 'support', 'concurrent', 'rachat_fusion', 'fin_de_projet', 'autre',
        ''), true)
        AS motive_ok,
    group_ok AND result_ok AND motive_ok AS ok
FROM field_feedback WHERE mois_liste IS NOT NULL
