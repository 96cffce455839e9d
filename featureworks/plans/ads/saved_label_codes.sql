WITH train AS (
    SELECT * FROM ad_impressions WHERE is_click IN (0, 1)
), users AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS code
    FROM train WHERE user_id IS NOT NULL GROUP BY user_id
), products AS (
    SELECT product, row_number() OVER (ORDER BY product) - 1 AS code
    FROM train WHERE product IS NOT NULL GROUP BY product
), campaigns AS (
    SELECT campaign_id, row_number() OVER (ORDER BY campaign_id) - 1 AS code
    FROM train WHERE campaign_id IS NOT NULL GROUP BY campaign_id
), genders AS (
    SELECT gender, row_number() OVER (ORDER BY gender) - 1 AS code
    FROM train WHERE gender IS NOT NULL GROUP BY gender
)
SELECT session_id,
    coalesce(users.code, -1) AS user_code,
    coalesce(products.code, -1) AS product_code,
    coalesce(campaigns.code, -1) AS campaign_code,
    coalesce(genders.code, -1) AS gender_code,
    products.product AS product_decoded
FROM ad_impressions
LEFT JOIN users USING (user_id)
LEFT JOIN products USING (product)
LEFT JOIN campaigns USING (campaign_id)
LEFT JOIN genders USING (gender)
