-- The confusion matrix, precision and recall at 0.5, at the top tenth and under the business rule.
SELECT operating_point,
    count(*) FILTER (flag AND churn = 1) AS tp, count(*) FILTER (flag AND churn = 0) AS fp,
    count(*) FILTER (NOT flag AND churn = 1) AS fn, count(*) FILTER (NOT flag AND churn = 0) AS tn,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    1.96 * sqrt(recall * (1 - recall) / nullif(tp + fn, 0)) AS recall_half_width
FROM flagged_scores UNPIVOT (flag FOR operating_point IN (half, protocol, business)) GROUP BY operating_point
