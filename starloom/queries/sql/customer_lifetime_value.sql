SELECT user_id, count(DISTINCT order_id) AS order_count, count(order_id) AS line_count,
    count(returned_at) AS returned_lines, min(line.created_at) AS first_order, max(line.created_at) AS last_order,
    coalesce(sum(sale_price::DOUBLE) FILTER (returned_at IS NULL), 0) AS kept_revenue,
    coalesce(sum(sale_price::DOUBLE - cost::DOUBLE) FILTER (returned_at IS NULL), 0) AS kept_profit
FROM ${silver_users} LEFT JOIN ${product_lines} line USING (user_id)
GROUP BY user_id
