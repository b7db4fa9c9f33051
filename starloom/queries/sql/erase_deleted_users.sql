WITH gone AS (SELECT id FROM prev_users WHERE id IS NOT NULL EXCEPT SELECT id FROM shop_users),
gone_keys AS (SELECT user_key FROM ${dim_users snapshot=prev} WHERE user_id IN (FROM gone)),
places(place, zone, run_date, table_name) AS (
    VALUES (1, 'raw', DATE '2025-05-31', 'users'), (2, 'raw', DATE '2025-06-30', 'users'),
        (3, 'clean', DATE '2025-05-31', 'users'), (4, 'clean', DATE '2025-06-30', 'users'),
        (5, 'modeling', DATE '2025-05-31', 'dim_users'), (6, 'modeling', DATE '2025-06-30', 'dim_users'),
        (7, 'warehouse', NULL, 'dim_users'), (8, 'modeling', DATE '2025-05-31', 'fact_order_items'),
        (9, 'modeling', DATE '2025-06-30', 'fact_order_items'), (10, 'warehouse', NULL, 'fact_order_items')
), contents(place, id, user_key) AS (
    SELECT 1, id, NULL::VARCHAR FROM prev_users
    UNION ALL SELECT 2, id, NULL FROM shop_users
    UNION ALL SELECT 3, user_id, NULL FROM ${silver_users snapshot=prev}
    UNION ALL SELECT 4, user_id, NULL FROM ${silver_users}
    UNION ALL SELECT 5, user_id, NULL FROM ${dim_users snapshot=prev}
    UNION ALL SELECT 6, user_id, NULL FROM ${dim_users}
    UNION ALL SELECT 7, user_id, NULL FROM ${upsert_dim_users}
    UNION ALL SELECT 8, NULL, user_key FROM ${fact_order_items snapshot=prev}
    UNION ALL SELECT 9, NULL, user_key FROM ${fact_order_items}
    UNION ALL SELECT 10, NULL, user_key FROM ${upsert_fact_order_items}
), counts AS (
    SELECT place, count(*) AS stored, count(*) FILTER (id IN (FROM gone)) AS removed,
        count(*) FILTER (user_key IN (FROM gone_keys)) AS changed, count(*) - count(user_key) AS keyless
    FROM contents
    GROUP BY place
)
SELECT zone, run_date, table_name, coalesce(removed + changed, 0) AS affected_rows,
    coalesce(stored - removed, 0) AS rows_after,
    if(table_name = 'fact_order_items', coalesce(keyless + changed, 0), NULL) AS unlinked_facts
FROM places LEFT JOIN counts USING (place)
