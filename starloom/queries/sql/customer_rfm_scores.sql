SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT user_id, (DATE '2025-06-30' - max(created_at))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS order_count, sum(${cents})::BIGINT AS spend_cents
    FROM ${silver_order_items} SEMI JOIN ${silver_users} USING (user_id)
    WHERE created_at <= DATE '2025-06-30'
    GROUP BY user_id
)
