WITH lines AS (
    SELECT user_id, created_at, date_trunc('month', min(created_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM ${silver_order_items}
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, created_at)::INTEGER AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM lines
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM lines GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_users
