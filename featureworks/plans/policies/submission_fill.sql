WITH template AS (
    SELECT policy_id,
        max(score) FILTER (model_name = 'm1' AND score BETWEEN 0 AND 1) AS m1,
        max(score) FILTER (model_name = 'm2' AND score BETWEEN 0 AND 1) AS m2
    FROM policy_scores GROUP BY policy_id HAVING count(renewal) = 0
)
SELECT policy_id, row_number() OVER (ORDER BY policy_id) AS line_no, coalesce(m1, m2) AS score,
    CASE WHEN m1 IS NOT NULL THEN 'm1' WHEN m2 IS NOT NULL THEN 'm2' ELSE 'missing' END AS filled_by
FROM template
