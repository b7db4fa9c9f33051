SELECT yyyy_mm, category, sum(item_quantity)::BIGINT AS units, count(DISTINCT order_id) AS order_count,
    sum(total_sale_price::DOUBLE) AS revenue, sum(total_cost::DOUBLE) AS total_cost, sum(profit::DOUBLE) AS profit
FROM ${fact_order_items}
JOIN ${dim_date} ON created_at = date_key
LEFT JOIN ${dim_products} USING (product_key)
GROUP BY yyyy_mm, category
