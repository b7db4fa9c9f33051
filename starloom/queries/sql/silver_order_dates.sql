SELECT order_id, max(${utc_day of=created_at}) AS created_at
FROM ${snapshot}_orders
WHERE order_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY order_id
