WITH offers AS (
    SELECT policy_id, model_name, score AS p, premium, unnest(range(0, 300, 10))::INT AS incentive
    FROM (SELECT DISTINCT * FROM policy_scores WHERE score BETWEEN 0 AND 1 AND isfinite(premium))
), valued AS (
    SELECT *, 10 * (1 - exp(-incentive / 400)) AS effort, 0.2 * (1 - exp(-effort / 5)) AS uplift,
        p * (1 + uplift) * premium - incentive AS expected_net
    FROM offers
), chosen AS (
    SELECT * FROM valued WHERE uplift < 1 - p OR incentive = 0
    QUALIFY row_number() OVER (PARTITION BY policy_id, model_name ORDER BY expected_net DESC, incentive) = 1
)
SELECT policy_id, model_name, incentive, uplift, expected_net,
    CASE WHEN p < 0.4 THEN 0 WHEN p > 0.95 THEN 300 WHEN p > 0.9 THEN 350 ELSE 400 END AS tiered_incentive
FROM chosen
