WITH facts AS (
    SELECT DATE '2025-05-31' AS run_date, created_at, department, country, center.name, user_id, total_sale_price, profit
    FROM ${fact_order_items snapshot=prev}
    LEFT JOIN ${dim_products snapshot=prev} USING (product_key)
    LEFT JOIN ${dim_users snapshot=prev} USING (user_key)
    LEFT JOIN ${dim_distributions snapshot=prev} center USING (distribution_center_key)
    UNION ALL
    SELECT DATE '2025-06-30', created_at, department, country, center.name, user_id, total_sale_price, profit
    FROM ${upsert_fact_order_items}
    LEFT JOIN ${upsert_dim_products} USING (product_key)
    LEFT JOIN ${upsert_dim_users} USING (user_key)
    LEFT JOIN ${upsert_dim_distributions} center USING (distribution_center_key)
)
SELECT run_date, yyyy_mm, department, country, name AS center_name, count(*) AS fact_rows,
    count(DISTINCT user_id) AS buyer_count, sum(total_sale_price::DOUBLE) AS revenue, sum(profit::DOUBLE) AS profit
FROM facts JOIN ${dim_date} ON created_at = date_key
GROUP BY ALL
