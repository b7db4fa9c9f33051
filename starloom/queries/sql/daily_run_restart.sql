SELECT created_at_partition, count(*) AS fact_rows, count(*) - count(product_key) AS unkeyed_rows,
    sum(total_sale_price::DOUBLE) AS revenue
FROM ${upsert_fact_order_items}
GROUP BY ALL
