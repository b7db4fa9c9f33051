-- One row per silver value of every product, user and center, as text, with the entity's key.
FROM (SELECT 'dim_products' AS table_name, product_id AS entity_id, product_key AS key,
    COLUMNS(* EXCLUDE (product_key))::VARCHAR FROM ${keyed_products})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, entity_id, key))))
UNION ALL
FROM (SELECT 'dim_users' AS table_name, user_id AS entity_id, user_key AS key,
    COLUMNS(* EXCLUDE (user_key))::VARCHAR FROM ${keyed_users})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, entity_id, key))))
UNION ALL
FROM (SELECT 'dim_distributions' AS table_name, distribution_center_id AS entity_id, distribution_center_key AS key,
    COLUMNS(* EXCLUDE (distribution_center_key))::VARCHAR FROM ${dim_distributions})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, entity_id, key))))
