WITH favourites AS (
    SELECT user_id, product AS top_product FROM user_logs WHERE product IS NOT NULL GROUP BY user_id, product
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product) = 1
)
SELECT user_id, count(*) AS n_visits, count(*) FILTER (user_action = 'interest') AS n_interest,
    count(DISTINCT product) AS n_products, top_product,
    min(date_time) AS first_seen, max(date_time) AS last_seen
FROM user_logs LEFT JOIN favourites USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id, top_product
