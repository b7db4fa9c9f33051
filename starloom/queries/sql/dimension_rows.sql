-- The rows of all three dimensions, each as its key and a text of all its values.
SELECT 'dim_products' AS table_name, product_key AS key, d::VARCHAR AS content FROM ${dim_products} d
UNION ALL SELECT 'dim_users', user_key, d::VARCHAR FROM ${dim_users} d
UNION ALL SELECT 'dim_distributions', distribution_center_key, d::VARCHAR FROM ${dim_distributions} d
