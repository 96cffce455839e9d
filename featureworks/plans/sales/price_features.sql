WITH volumes AS (
    SELECT DISTINCT agency, sku, year_month,
        if(isfinite(price), price, NULL) AS price,
        if(isfinite(net_price), net_price, NULL) AS net_price,
        if(isfinite(promotions), promotions, NULL) AS promotions,
        if(isfinite(volume), volume, NULL) AS volume
    FROM monthly_volumes
), filled AS (
    SELECT *,
        if(price = 0, median(price) OVER (), price) AS price_filled,
        if(net_price = 0, median(net_price) OVER (), net_price) AS net_price_filled,
        if(promotions = 0, median(promotions) OVER (), promotions) AS promotions_filled
    FROM volumes
)
SELECT agency, sku, year_month, year_month // 100 AS period_year, year_month % 100 AS period_month,
    price_filled, net_price_filled, promotions_filled,
    (price_filled - net_price_filled) / nullif(price_filled, 0) AS discount,
    (discount < 0)::INT AS markup,
    CASE
        WHEN price_filled <= 210 THEN 'low' WHEN price_filled <= 380 THEN 'mid'
        WHEN price_filled > 380 THEN 'high'
    END AS price_range,
    if(volume >= 0, ln(1 + volume), NULL) AS log_volume,
    if(volume >= 0, sqrt(volume), NULL) AS root_volume
FROM filled
