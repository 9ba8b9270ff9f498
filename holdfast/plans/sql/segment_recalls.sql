-- The columns of segment_fairness that need no resampling.
SELECT variable, coalesce(written, 'non renseigné') AS segment, count(*) AS accounts, sum(churn)::BIGINT AS churners,
    count(*) FILTER (protocol) AS flagged, avg(churn) AS churn_rate,
    coalesce(avg(protocol::INT) FILTER (churn = 1), 0) AS recall,
    coalesce(avg(churn) FILTER (protocol), 0) AS precision,
    accounts >= 50 AND churners >= 10 AS conclusive
FROM flagged_scores UNPIVOT INCLUDE NULLS (written FOR variable IN (secteur, pays, taille_entreprise))
GROUP BY variable, segment
