-- Rank all scored accounts by the expected value of a contact, and treat the profitable ones within capacity.
SELECT client_id, proba * valeur_vie_client_eur * 0.25 AS expected_value, expected_value - 135 AS net_value,
    CASE WHEN valeur_vie_client_eur >= 0 THEN 135 / (135 + 0.25 * valeur_vie_client_eur) END AS threshold,
    coalesce(proba > threshold, false) AS profitable,
    row_number() OVER (ORDER BY expected_value DESC NULLS LAST, client_id) AS rang,
    profitable AND rang <= 140 AS treated
FROM scored_accounts
