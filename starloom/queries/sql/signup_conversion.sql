WITH signups AS (
    SELECT user_id, traffic_source, ${utc_day of=created_at} AS day FROM ${silver_users} WHERE created_at IS NOT NULL
), waits AS (
    SELECT user_id, traffic_source, day, min(created_at - day) FILTER (created_at - day BETWEEN 0 AND 30) AS wait
    FROM signups LEFT JOIN ${silver_order_items} USING (user_id)
    GROUP BY ALL
)
SELECT traffic_source, date_trunc('month', day)::DATE AS signup_month, count(*) AS user_count,
    count(wait) AS converted_users, count(wait) / count(*) AS conversion_rate, avg(wait) AS mean_days
FROM waits
GROUP BY ALL
