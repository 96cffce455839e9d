WITH counts AS (
    SELECT product, date_time::DATE AS log_day, count(*) AS n_actions,
        count(*) FILTER (user_action = 'interest') AS n_interest
    FROM user_logs WHERE product IS NOT NULL AND user_action IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * n_interest / n_actions AS interest_pct,
    n_actions / sum(n_actions) OVER (PARTITION BY log_day) AS popularity
FROM counts
