WITH suites AS (
    SELECT 'fact_order_items' AS table_name, count(*) AS row_count, MAP {
        'order_id not_null': count(*) - count(order_id),
        'created_at not_null': count(*) - count(created_at)} AS failures
    FROM ${fact_order_items}
    UNION ALL
    SELECT 'dim_products', count(*), MAP {
        'product_key not_null': count(*) - count(product_key),
        'product_key unique': count(*) FILTER (copies > 1)}
    FROM (SELECT *, count(*) OVER (PARTITION BY product_key) AS copies FROM ${dim_products})
    UNION ALL
    SELECT 'dim_users', count(*), MAP {
        'user_key not_null': count(*) - count(user_key),
        'user_key unique': count(*) FILTER (copies > 1),
        'email regex': count(*) FILTER (NOT ${email_ok}),
        'gender in_set': count(*) FILTER (gender NOT IN ('M', 'F')),
        'latitude between': count(*) FILTER (abs(latitude) > 90),
        'longitude between': count(*) FILTER (abs(longitude) > 180)}
    FROM (SELECT *, count(*) OVER (PARTITION BY user_key) AS copies FROM ${dim_users})
    UNION ALL
    SELECT 'dim_distributions', count(*), MAP {
        'distribution_center_key not_null': count(*) - count(distribution_center_key),
        'distribution_center_key unique': count(*) FILTER (copies > 1),
        'latitude between': count(*) FILTER (abs(latitude) > 90),
        'longitude between': count(*) FILTER (abs(longitude) > 180)}
    FROM (SELECT *, count(*) OVER (PARTITION BY distribution_center_key) AS copies FROM ${dim_distributions})
)
SELECT table_name, split_part(entry.key, ' ', 1) AS column_name, split_part(entry.key, ' ', 2) AS check_name,
    row_count, entry.value AS failed_rows, entry.value = 0 AS success
FROM (SELECT *, unnest(map_entries(failures)) AS entry FROM suites)
