-- Every point of the precision-recall and ROC curves: one per distinct score.
SELECT threshold, tp, fp, tp / (tp + fp) AS precision, tp / nullif(max(tp) OVER (), 0) AS recall,
    fp / nullif(max(fp) OVER (), 0) AS false_positive_rate
FROM (
    SELECT DISTINCT proba AS threshold, (sum(churn) OVER above)::BIGINT AS tp, (sum(1 - churn) OVER above)::BIGINT AS fp
    FROM scored_accounts WINDOW above AS (ORDER BY proba DESC)
)
