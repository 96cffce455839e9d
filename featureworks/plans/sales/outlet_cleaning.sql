WITH volumes AS (
    SELECT DISTINCT agency, sku, year_month, item_type, item_fat_content, outlet_type, outlet_size,
        if(isfinite(item_weight), item_weight, NULL) AS item_weight,
        if(isfinite(item_visibility), item_visibility, NULL) AS item_visibility
    FROM monthly_volumes
), items AS (
    SELECT item_type, avg(item_weight) AS mean_weight, avg(item_visibility) AS mean_visibility
    FROM volumes GROUP BY item_type
), sizes AS (
    SELECT outlet_type, outlet_size AS usual_size FROM volumes WHERE outlet_size IS NOT NULL
    GROUP BY outlet_type, outlet_size
    QUALIFY row_number() OVER (PARTITION BY outlet_type ORDER BY count(*) DESC, outlet_size) = 1
)
SELECT agency, sku, year_month, left(sku, 2) AS item_category,
    CASE item_fat_content
        WHEN 'LF' THEN 'Low Fat' WHEN 'low fat' THEN 'Low Fat' WHEN 'reg' THEN 'Regular' ELSE item_fat_content
    END AS fat_content,
    coalesce(item_weight, mean_weight) AS weight,
    coalesce(item_visibility, mean_visibility) AS visibility,
    coalesce(outlet_size, usual_size) AS size_filled
FROM volumes LEFT JOIN items USING (item_type) LEFT JOIN sizes USING (outlet_type)
