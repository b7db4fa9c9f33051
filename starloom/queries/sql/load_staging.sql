SELECT 'staging_fact_order_items' AS table_name, created_at_partition AS partition_day, count(*) AS row_count,
    16 AS column_count
FROM ${fact_order_items}
GROUP BY created_at_partition
UNION ALL SELECT 'staging_dim_products', NULL, count(*), 7 FROM ${silver_products}
UNION ALL SELECT 'staging_dim_users', NULL, count(*), 14 FROM ${silver_users}
UNION ALL SELECT 'staging_dim_distributions', NULL, count(*), 5 FROM ${silver_centers}
