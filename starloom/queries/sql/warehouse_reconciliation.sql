WITH source AS ${fact_order_items}, sides AS (
    SELECT *, true AS in_source, false AS stale FROM source
    UNION ALL
    SELECT *, false, product_key IS NOT NULL
        AND NOT EXISTS (FROM source s WHERE s.order_id = w.order_id AND s.product_key = w.product_key)
    FROM ${upsert_fact_order_items} w
)
SELECT strftime(created_at_partition, '%Y-%m') AS yyyy_mm,
    count(*) FILTER (in_source) AS source_rows,
    count(*) FILTER (NOT in_source) AS warehouse_rows,
    warehouse_rows - source_rows AS excess_rows,
    count(*) FILTER (stale) AS stale_rows,
    sum(total_sale_price::DOUBLE) FILTER (in_source) AS source_revenue,
    sum(total_sale_price::DOUBLE) FILTER (NOT in_source) AS warehouse_revenue
FROM sides
GROUP BY yyyy_mm
