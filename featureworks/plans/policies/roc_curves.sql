WITH used AS (
    SELECT DISTINCT * FROM policy_scores WHERE renewal IN (0, 1) AND isfinite(score)
)
SELECT DISTINCT model_name, score AS threshold,
    sum(renewal) OVER above::BIGINT AS true_positives,
    sum(1 - renewal) OVER above::BIGINT AS false_positives,
    sum(renewal) OVER above / nullif(sum(renewal) OVER model, 0) AS tpr,
    sum(1 - renewal) OVER above / nullif(sum(1 - renewal) OVER model, 0) AS fpr
FROM used
WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)
