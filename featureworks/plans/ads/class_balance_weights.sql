SELECT session_id, is_click,
    count(*) OVER () / (count(DISTINCT is_click) OVER () * count(*) OVER same_class) AS balanced_weight,
    if(is_click = 1, sum(1 - is_click) OVER () / count(*) OVER same_class, 1) AS ratio_weight,
    avg(is_click) OVER () AS click_rate,
    avg(is_click) OVER (PARTITION BY date_time::DATE) AS day_click_rate
FROM ad_impressions WHERE is_click IN (0, 1)
WINDOW same_class AS (PARTITION BY is_click)
