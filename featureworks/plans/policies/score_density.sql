WITH used AS (
    SELECT DISTINCT * FROM policy_scores WHERE isfinite(score)
), grid AS (
    SELECT model_name, count(*) AS n, stddev_samp(score) * pow(count(*), -0.2) AS bandwidth,
        unnest(range(101))::INT AS grid_no
    FROM used GROUP BY model_name HAVING count(DISTINCT score) > 1
)
SELECT model_name, grid_no, grid_no / 100 AS x, n, bandwidth,
    avg(exp(-pow((grid_no / 100 - score) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM used JOIN grid USING (model_name) GROUP BY ALL
