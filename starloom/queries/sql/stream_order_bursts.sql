WITH gaps AS (
    SELECT user_id, order_id, created_at,
        epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)) AS gap
    FROM shop_orders
    WHERE user_id IS NOT NULL AND order_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at, count(DISTINCT order_id) AS order_count
FROM (SELECT *, count(*) FILTER (gap > 1_800_000_000) OVER (PARTITION BY user_id ORDER BY created_at) AS burst
    FROM gaps)
GROUP BY user_id, burst
