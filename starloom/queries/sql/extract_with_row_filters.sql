WITH kept_orders AS (FROM shop_orders WHERE ${utc_day of=created_at} >= DATE '2025-01-01' AND status != 'Cancelled')
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'orders', order_id FROM kept_orders
    UNION ALL SELECT 'order_items', id FROM shop_order_items SEMI JOIN kept_orders USING (order_id) WHERE returned_at IS NULL
    UNION ALL SELECT 'products', id FROM shop_products WHERE department = 'Women'
    UNION ALL SELECT 'users', id FROM shop_users WHERE age >= 18
    UNION ALL SELECT 'distribution_centers', id FROM shop_centers
) records(table_name, key_value)
GROUP BY ALL
