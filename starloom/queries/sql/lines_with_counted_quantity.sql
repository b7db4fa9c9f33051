SELECT order_id, product_id, units AS item_quantity, sale_price,
    (sale_price::DOUBLE * units)::FLOAT AS total_sale_price,
    (cost::DOUBLE * units)::FLOAT AS total_cost,
    total_sale_price - total_cost AS profit
FROM ${product_lines}
JOIN (
    SELECT order_id, product_id, count(*)::INTEGER AS units
    FROM (SELECT DISTINCT order_id, product_id, id FROM ${snapshot}_order_items)
    GROUP BY ALL
) USING (order_id, product_id)
