WITH known AS (
    SELECT user_id, product, (SELECT max(date_time)::DATE FROM user_logs) - date_time::DATE >= 7 AS is_earlier
    FROM user_logs WHERE user_id IS NOT NULL AND product IS NOT NULL
), favourites AS (
    SELECT user_id, first(product ORDER BY n DESC, product) AS favourite
    FROM (SELECT user_id, product, count(*) AS n FROM known WHERE is_earlier GROUP BY ALL) GROUP BY user_id
), judged AS (
    SELECT product, favourite FROM known JOIN favourites USING (user_id) WHERE NOT is_earlier
), actual AS (
    SELECT product, sum(n) AS occurs, sum(n) FILTER (product = favourite) AS hits,
        first(favourite ORDER BY n DESC, favourite) FILTER (product <> favourite) AS mistaken_for
    FROM (SELECT product, favourite, count(*) AS n FROM judged GROUP BY ALL) GROUP BY product
), predicted AS (
    SELECT favourite AS product, count(*) AS guesses FROM judged GROUP BY favourite
)
SELECT product,
    coalesce(occurs, 0)::BIGINT AS n_actual,
    coalesce(guesses, 0)::BIGINT AS n_predicted,
    coalesce(hits, 0)::BIGINT AS n_right,
    mistaken_for,
    n_right / nullif(n_predicted, 0) AS "precision",
    n_right / nullif(n_actual, 0) AS recall,
    2 * n_right / (n_actual + n_predicted) AS f1
FROM actual FULL JOIN predicted USING (product)
