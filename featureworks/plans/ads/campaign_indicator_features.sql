WITH described AS (
    SELECT session_id, communication_type, string_split(topics, ':') AS tags, (
        SELECT coalesce(list_sort(list_distinct(list(communication_type))), []) FROM campaigns
    ) AS kinds
    FROM ad_impressions LEFT JOIN campaigns USING (campaign_id)
)
SELECT session_id,
    [(kind IS NOT DISTINCT FROM communication_type)::INT FOR kind IN kinds] AS type_flags,
    len(tags)::INT AS topic_count,
    [
        coalesce(list_contains(tags, topic), false)::INT
        FOR topic IN ['travel', 'dining', 'cashback', 'fuel', 'fashion', 'health', 'games', 'music', 'home']
    ] AS topic_flags
FROM described
