WITH used AS (
    SELECT DISTINCT agency, sku, year_month, outlet_type, volume
    FROM monthly_volumes WHERE isfinite(volume) AND outlet_type IS NOT NULL
), span AS (
    SELECT if(min(volume) = max(volume), 0.5, 0) AS margin,
        min(volume) - margin AS lowest, max(volume) + margin AS highest, list(DISTINCT outlet_type) AS kinds
    FROM used
), bins AS (
    SELECT unnest(kinds) AS outlet_type, bin_no,
        lowest + (highest - lowest) * bin_no / 100 AS lo,
        if(bin_no = 99, highest, lowest + (highest - lowest) * (bin_no + 1) / 100) AS hi
    FROM (SELECT *, unnest(range(100))::INT AS bin_no FROM span)
)
SELECT b.outlet_type, bin_no, lo, hi, count(volume) FILTER (volume < hi OR bin_no = 99) AS n
FROM bins b LEFT JOIN used u ON b.outlet_type = u.outlet_type AND volume BETWEEN lo AND hi
GROUP BY ALL
