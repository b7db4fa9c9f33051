WITH users AS (
    SELECT DISTINCT user_key, user_id
    FROM (FROM ${dim_users snapshot=prev} UNION ALL FROM ${dim_users})
    WHERE (${email_ok} AND gender IN ('M', 'F') AND ${usable_position}) IS NOT false
), centers AS (
    SELECT DISTINCT distribution_center_key, distribution_center_id
    FROM (FROM ${dim_distributions snapshot=prev} UNION ALL FROM ${dim_distributions})
    WHERE ${usable_position} IS NOT false
)
SELECT order_id, product_id, user_id, distribution_center_id, status, created_at_partition, total_sale_price, profit
FROM ${upsert_fact_order_items}
LEFT JOIN ${upsert_dim_products} USING (product_key)
LEFT JOIN users USING (user_key)
LEFT JOIN centers USING (distribution_center_key)
WHERE created_at IS NOT NULL
