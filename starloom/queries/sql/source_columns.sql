SELECT 'orders' AS table_name, column_name, column_type FROM (DESCRIBE shop_orders)
UNION ALL SELECT 'order_items', column_name, column_type FROM (DESCRIBE shop_order_items)
UNION ALL SELECT 'products', column_name, column_type FROM (DESCRIBE shop_products)
UNION ALL SELECT 'users', column_name, column_type FROM (DESCRIBE shop_users)
UNION ALL SELECT 'distribution_centers', column_name, column_type FROM (DESCRIBE shop_centers)
