WITH decided AS (
    SELECT model_name, renewal, score, unnest(['above', 'at_least']) AS cut_rule,
        unnest([score > 0.5, score >= 0.5]) AS yes
    FROM (SELECT DISTINCT * FROM policy_scores WHERE renewal IN (0, 1) AND score BETWEEN 0 AND 1)
), counts AS (
    SELECT model_name, cut_rule,
        count(*) FILTER (yes AND renewal = 1) AS tp, count(*) FILTER (yes AND renewal = 0) AS fp,
        count(*) FILTER (NOT yes AND renewal = 1) AS fn, count(*) FILTER (NOT yes AND renewal = 0) AS tn,
        avg(-ln(greatest(if(renewal = 1, score, 1 - score), 1e-15))) AS log_loss
    FROM decided GROUP BY ALL
)
SELECT model_name, cut_rule, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    tp / nullif(tp + fp, 0) AS precision_pos, tp / nullif(tp + fn, 0) AS recall_pos,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, log_loss
FROM counts
