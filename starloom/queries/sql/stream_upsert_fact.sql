SELECT order_id, product_id, product_key, user_key, distribution_center_key, status,
    strftime(line.created_at, '%Y%m%d')::INTEGER AS created_at,
    strftime(shipped_at, '%Y%m%d')::INTEGER AS shipped_at,
    strftime(delivered_at, '%Y%m%d')::INTEGER AS delivered_at,
    strftime(returned_at, '%Y%m%d')::INTEGER AS returned_at,
    cost, item_quantity, sale_price, cost AS total_cost, sale_price AS total_sale_price, sale_price - cost AS profit,
    line.created_at AS created_at_partition
FROM ${silver_order_items} line
LEFT JOIN ${keyed_products} USING (product_id)
LEFT JOIN ${keyed_users} USING (user_id)
LEFT JOIN ${dim_distributions} USING (distribution_center_id)
