SELECT table_name, rows_read, dropped_null, rows_read - dropped_null - rows_kept AS dropped_repeats, rows_kept
FROM (
    SELECT 'orders', count(*), count(*) FILTER (order_id IS NULL OR created_at IS NULL),
        (SELECT count(*) FROM ${silver_order_dates})
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', count(*), count(*) - count(product_id), (SELECT count(*) FROM ${silver_order_items})
    FROM shop_order_items SEMI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'products', count(*), count(*) - count(id), count(DISTINCT id) FROM shop_products
    UNION ALL SELECT 'users', count(*), count(*) - count(id), count(DISTINCT id) FROM shop_users
    UNION ALL SELECT 'distribution_centers', count(*), count(*) - count(id), count(DISTINCT id) FROM shop_centers
) counts(table_name, rows_read, dropped_null, rows_kept)
