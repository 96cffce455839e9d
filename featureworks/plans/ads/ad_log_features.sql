WITH actions AS (
    SELECT * FROM user_logs WHERE user_action IS NOT NULL
), products AS (
    SELECT product,
        count(*) / sum(count(*)) OVER () AS popularity,
        100 * avg((user_action = 'interest')::INT) AS interest_pct,
        100 * avg((user_action = 'view')::INT) AS view_pct
    FROM actions WHERE product IS NOT NULL GROUP BY product
), users AS (
    SELECT user_id, count(*) AS user_visits, count(DISTINCT product) AS user_products,
        count(DISTINCT user_action) AS user_actions
    FROM actions GROUP BY user_id
)
SELECT session_id, popularity, interest_pct, view_pct, user_visits, user_products, user_actions
FROM ad_impressions LEFT JOIN products USING (product) LEFT JOIN users USING (user_id)
