WITH order_days AS (
    SELECT DISTINCT order_id, ${utc_day of=created_at} AS day
    FROM shop_orders
    WHERE day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
), loaded AS (
    SELECT order_id, product_key, day, total_sale_price
    FROM ${fact_order_items} JOIN order_days USING (order_id)
    QUALIFY product_key IS NULL OR day = max(day) OVER (PARTITION BY order_id)
), final AS (
    SELECT created_at_partition, total_sale_price
    FROM ${fact_order_items snapshot=prev} t
    WHERE NOT EXISTS (
        FROM loaded s
        WHERE s.order_id = t.order_id AND s.product_key = t.product_key AND created_at_partition >= DATE '2015-01-01')
    UNION ALL
    SELECT day, total_sale_price FROM loaded
)
SELECT created_at_partition, count(*) AS fact_rows, sum(total_sale_price::DOUBLE) AS revenue FROM final GROUP BY ALL
