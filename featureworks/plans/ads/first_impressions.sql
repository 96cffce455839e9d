SELECT user_id, campaign_id, session_id, date_time, product, is_click,
    count(*) OVER (PARTITION BY user_id, campaign_id) AS n_impressions
FROM ad_impressions
WHERE campaign_id IN (SELECT campaign_id FROM campaigns) AND user_id IN (SELECT user_id FROM user_logs)
QUALIFY row_number() OVER (PARTITION BY user_id, campaign_id ORDER BY date_time, session_id) = 1
