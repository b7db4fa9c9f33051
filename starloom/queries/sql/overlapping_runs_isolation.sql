WITH fact AS ${upsert_fact_order_items}, members AS (
    SELECT table_name, key FROM ${dimension_rows snapshot=prev} UNION SELECT table_name, key FROM ${dimension_rows}
), views AS (
    SELECT 2 AS version, * FROM ${star_links}
    UNION ALL SELECT 1, * FROM ${model_star_schema snapshot=prev}
    UNION ALL SELECT 0, unnest(['dim_products', 'dim_users', 'dim_distributions']), 0, 0, 0, 0
)
SELECT version, version AS runs_loaded, linked_facts + unlinked_facts AS fact_rows, * EXCLUDE (version),
    0::BIGINT AS dangling_facts
FROM views
