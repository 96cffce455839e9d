WITH aged AS (
    SELECT user_id, product, date_time, max(date_time) OVER () AS latest FROM user_logs
), history AS (
    SELECT user_id, product, count(*) AS n FROM aged
    WHERE product IS NOT NULL AND date_time > latest - INTERVAL 40 DAY GROUP BY ALL
), recent AS (
    SELECT product, count(*) AS n FROM aged
    WHERE product IS NOT NULL AND date_time > latest - INTERVAL 10 DAY GROUP BY ALL
), lists AS (
    SELECT user_id,
        coalesce((list(product ORDER BY n DESC, product) FILTER (product IS NOT NULL))[:10], []) AS own,
        (SELECT coalesce(list(product ORDER BY n DESC, product)[:2], []) FROM recent) AS popular
    FROM (SELECT DISTINCT user_id FROM ad_impressions WHERE user_id IS NOT NULL)
    LEFT JOIN history USING (user_id)
    GROUP BY user_id
)
SELECT user_id,
    (own || [item FOR item IN popular IF NOT list_contains(own, item)])[:10] AS product_list,
    len(own)::INT AS own_count
FROM lists
