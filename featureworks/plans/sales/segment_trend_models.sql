WITH volumes AS (
    SELECT DISTINCT agency, sku, year_month,
        if(isfinite(avg_max_temp), avg_max_temp, NULL) AS avg_max_temp,
        if(isfinite(volume), volume, NULL) AS volume
    FROM monthly_volumes
), lines AS (
    SELECT agency, sku, count(*) AS n,
        if(count(DISTINCT avg_max_temp) > 1, regr_slope(volume, avg_max_temp), NULL) AS slope,
        if(count(DISTINCT avg_max_temp) > 1, regr_intercept(volume, avg_max_temp), NULL) AS intercept,
        if(count(DISTINCT avg_max_temp) > 1 AND count(DISTINCT volume) > 1, regr_r2(volume, avg_max_temp), NULL)
            AS r2
    FROM volumes WHERE volume IS NOT NULL AND avg_max_temp IS NOT NULL GROUP BY agency, sku
)
SELECT agency, sku, year_month, coalesce(n, 0) AS n, slope, intercept, r2,
    intercept + slope * avg_max_temp AS prediction
FROM volumes LEFT JOIN lines USING (agency, sku)
