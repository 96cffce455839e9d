WITH policies AS (
    SELECT policy_id, max(premium) FILTER (isfinite(premium)) AS premium,
        max(score) FILTER (model_name = 'm1' AND isfinite(score)) AS a,
        max(score) FILTER (model_name = 'm2' AND isfinite(score)) AS b,
        max(score) FILTER (model_name = 'm3' AND isfinite(score)) AS c
    FROM policy_scores GROUP BY policy_id
)
SELECT policy_id, 0.5 * a + 0.5 * b AS even_blend, 0.6 * a + 0.5 * b AS weighted_blend,
    (weighted_blend > 0.5)::INT AS flagged,
    (0.6 * a + 0.85 * b) / nullif(max(0.6 * a + 0.85 * b) OVER (), 0) AS rescaled_blend,
    if(premium >= 10000, 0.3 * a + 0.35 * b + 0.35 * c, even_blend) AS segment_blend
FROM policies
