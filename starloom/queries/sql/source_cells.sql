-- One row per value of the five source tables, as text, with its row's id and a text of the whole row.
-- Adding zero gives -0.0 the text of 0.0, which it equals.
FROM (SELECT 'orders' AS table_name, order_id AS key_value, true AS extracted, r::VARCHAR AS content,
    COLUMNS(*)::VARCHAR FROM shop_orders r)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, key_value, extracted, content))))
UNION ALL
FROM (SELECT 'order_items' AS table_name, id AS key_value, order_id IN (SELECT order_id FROM shop_orders) AS extracted,
    r::VARCHAR AS content, COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (sale_price + 0.0 AS sale_price) FROM shop_order_items) r)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, key_value, extracted, content))))
UNION ALL
FROM (SELECT 'products' AS table_name, id AS key_value, true AS extracted, r::VARCHAR AS content, COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (cost + 0.0 AS cost, retail_price + 0.0 AS retail_price) FROM shop_products) r)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, key_value, extracted, content))))
UNION ALL
FROM (SELECT 'users' AS table_name, id AS key_value, true AS extracted, r::VARCHAR AS content, COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (latitude + 0.0 AS latitude, longitude + 0.0 AS longitude) FROM shop_users) r)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, key_value, extracted, content))))
UNION ALL
FROM (SELECT 'distribution_centers' AS table_name, id AS key_value, true AS extracted, r::VARCHAR AS content,
    COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (latitude + 0.0 AS latitude, longitude + 0.0 AS longitude) FROM shop_centers) r)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, key_value, extracted, content))))
