WITH lengths AS (
    SELECT campaign_id, communication_type,
        len(regexp_extract_all(email_body, '[\pL\pN]+|[^ \t\n\v\f\r]'))::INT AS body_tokens,
        len(regexp_extract_all(subject, '[\pL\pN]+|[^ \t\n\v\f\r]'))::INT AS subject_tokens
    FROM campaigns
)
SELECT session_id, communication_type, body_tokens, subject_tokens,
    (isodow(date_time) - 1)::INT AS day_of_week,
    hour(date_time)::INT AS hour_of_day,
    avg(is_click) FILTER (is_click IN (0, 1) AND user_id IS NOT NULL) OVER (
        PARTITION BY user_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS user_click_rate
FROM ad_impressions LEFT JOIN lengths USING (campaign_id)
