WITH labelled AS (
    SELECT * FROM ad_impressions WHERE is_click IN (0, 1)
)
SELECT user_id, count(*) AS n_rows, sum(is_click)::BIGINT AS n_clicks, max(date_time)::DATE AS last_day,
    (sum(is_click) + 5 * (SELECT avg(is_click) FROM labelled)) / (count(*) + 5) AS click_mean,
    count(*) / (SELECT count(*) FROM labelled) AS frequency
FROM labelled WHERE user_id IS NOT NULL GROUP BY user_id
