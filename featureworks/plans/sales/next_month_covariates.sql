WITH volumes AS (
    SELECT DISTINCT agency, sku, year_month, avg_population,
        if(isfinite(price), price, NULL) AS price,
        if(isfinite(net_price), net_price, NULL) AS net_price,
        if(isfinite(promotions), promotions, NULL) AS promotions,
        if(isfinite(avg_max_temp), avg_max_temp, NULL) AS avg_max_temp
    FROM monthly_volumes
), dated AS (
    SELECT *, max(make_date(year_month // 100, year_month % 100, 1)) OVER () + INTERVAL 1 MONTH AS target
    FROM volumes
), marked AS (
    SELECT *, year_month % 100 = month(target) AS same FROM dated
), outlets AS (
    SELECT agency, avg(degrees) AS mean_temp, max(people) AS population
    FROM (
        SELECT agency, avg(avg_max_temp) FILTER (same) AS degrees, max(avg_population) AS people
        FROM marked GROUP BY agency, year_month
    )
    GROUP BY agency
)
SELECT agency, sku, year(target)::INT AS target_year, month(target)::INT AS target_month,
    count(*) FILTER (same) AS months_seen,
    max(price) FILTER (same) AS max_price,
    avg(net_price) FILTER (same) AS mean_net_price,
    avg(promotions) FILTER (same) AS mean_promotions,
    mean_temp, population, (month(target) = 1)::INT AS new_year
FROM marked JOIN outlets USING (agency) GROUP BY ALL
