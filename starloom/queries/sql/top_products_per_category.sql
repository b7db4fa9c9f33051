SELECT category, row_number() OVER (PARTITION BY category ORDER BY revenue_cents DESC, product_id)::INTEGER AS position,
    product_id, name, brand, line_count, revenue_cents
FROM ${silver_products}
JOIN (
    SELECT product_id, count(*) AS line_count, sum(${cents})::BIGINT AS revenue_cents
    FROM ${silver_order_items}
    GROUP BY ALL
) USING (product_id)
QUALIFY position <= 10
