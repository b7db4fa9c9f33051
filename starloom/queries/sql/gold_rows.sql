-- The rows of all four gold tables: what each is matched on, if it can match, and whether it passes its row checks.
SELECT 'fact_order_items' AS table_name,
    if(created_at_partition >= DATE '2015-01-01', order_id || product_key, NULL) AS key, created_at IS NOT NULL AS passes
FROM ${fact_order_items}
UNION ALL SELECT 'dim_products', product_key, true FROM ${dim_products}
UNION ALL SELECT 'dim_users', user_key, (${email_ok} AND gender IN ('M', 'F') AND ${usable_position}) IS NOT false
FROM ${dim_users}
UNION ALL SELECT 'dim_distributions', distribution_center_key, ${usable_position} IS NOT false FROM ${dim_distributions}
