SELECT order_id, line.product_id, product.product_id IS NOT NULL AS listed, line.created_at, counted.total_sale_price
FROM ${lines_with_counted_quantity} counted
JOIN ${silver_order_items} line USING (order_id, product_id)
LEFT JOIN ${silver_products} product ON product.product_id = line.product_id
