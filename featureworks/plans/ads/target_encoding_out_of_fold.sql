WITH marked AS (
    SELECT *, if(is_click IN (0, 1), is_click, NULL) AS click,
        if(is_click IN (0, 1), (session_id % 5 + 5) % 5, NULL)::INT AS fold
    FROM ad_impressions
), cells AS (
    SELECT session_id, fold, click, (SELECT avg(click) FROM marked) AS g,
        unnest(['user', 'product', 'campaign', 'category_2']) AS field,
        unnest([user_id::TEXT, product, campaign_id::TEXT, product_category_2::TEXT]) AS val
    FROM marked
), encoded AS (
    SELECT session_id, fold, field,
        CASE
            WHEN fold IS NOT NULL AND val IS NULL THEN g
            WHEN fold IS NOT NULL THEN (sum(click) OVER every_fold - sum(click) OVER own_fold + 5 * g)
                / (count(click) OVER every_fold - count(click) OVER own_fold + 5)
            WHEN val IS NOT NULL THEN (sum(click) OVER every_fold + 5 * g) / (count(click) OVER every_fold + 5)
        END AS mean
    FROM cells
    WINDOW every_fold AS (PARTITION BY field, val), own_fold AS (PARTITION BY field, val, fold)
)
SELECT session_id, fold,
    max(mean) FILTER (field = 'user') AS user_mean,
    max(mean) FILTER (field = 'product') AS product_mean,
    max(mean) FILTER (field = 'campaign') AS campaign_mean,
    max(mean) FILTER (field = 'category_2') AS category_2_mean
FROM encoded GROUP BY session_id, fold
