WITH cells AS (
    SELECT
        unnest(['user_id', 'product', 'campaign_id', 'gender', 'age_level', 'product_category_2']) AS column_name,
        unnest([user_id, NULL, campaign_id, NULL, age_level, product_category_2]) AS num,
        unnest([NULL, product, NULL, gender, NULL, NULL]) AS txt
    FROM ad_impressions
), counts AS (
    SELECT column_name, num, txt, count(*) AS n FROM cells WHERE num IS NOT NULL OR txt IS NOT NULL GROUP BY ALL
)
SELECT column_name, coalesce(num::TEXT, txt) AS value_text, n,
    n / sum(n) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, num, txt) AS place,
    count(*) OVER (PARTITION BY column_name) AS n_distinct
FROM counts
