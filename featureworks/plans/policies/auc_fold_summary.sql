WITH used AS (
    SELECT DISTINCT * FROM policy_scores WHERE renewal IN (0, 1) AND isfinite(score) AND fold IS NOT NULL
), ranked AS (
    SELECT model_name, fold, renewal,
        rank() OVER (PARTITION BY model_name, fold ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, fold, score) - 1) / 2 AS fold_rank,
        rank() OVER (PARTITION BY model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS model_rank
    FROM used
), folds AS (
    SELECT model_name, fold, count(*) AS n, sum(renewal)::BIGINT AS positives,
        (avg(fold_rank) FILTER (renewal = 1) - (sum(renewal) + 1) / 2) / nullif(sum(1 - renewal), 0) AS auc
    FROM ranked GROUP BY model_name, fold
), models AS (
    SELECT model_name,
        (avg(model_rank) FILTER (renewal = 1) - (sum(renewal) + 1) / 2) / nullif(sum(1 - renewal), 0)
            AS pooled_auc
    FROM ranked GROUP BY model_name
)
SELECT folds.*, avg(auc) OVER model AS mean_auc, stddev_pop(auc) OVER model AS std_auc, pooled_auc
FROM folds JOIN models USING (model_name) WINDOW model AS (PARTITION BY model_name)
