SELECT reason, count(order_id) AS fact_rows, count(DISTINCT order_id) AS order_count,
    sum(total_sale_price::DOUBLE) AS revenue
FROM unnest(['null_product_key', 'null_date', 'before_guard', 'matchable']) reasons(reason)
LEFT JOIN ${fact_order_items} ON reason = CASE
    WHEN product_key IS NULL THEN 'null_product_key'
    WHEN created_at_partition IS NULL THEN 'null_date'
    WHEN created_at_partition < DATE '2015-01-01' THEN 'before_guard'
    ELSE 'matchable'
END
GROUP BY reason
