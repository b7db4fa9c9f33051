WITH sold AS ${silver_order_items}, totals AS (SELECT product_id, count(*) AS orders FROM sold GROUP BY ALL)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    pair_orders / a.orders AS confidence,
    pair_orders * (SELECT count(DISTINCT order_id) FROM sold) / (a.orders * b.orders) AS lift
FROM ${product_pairs} JOIN totals a ON a.product_id = product_a JOIN totals b ON b.product_id = product_b
WHERE product_a < product_b AND pair_orders >= 3
