SELECT file_path, outcome, count(*) AS record_count, sum(sale_price::DOUBLE) FILTER (outcome = 'loaded') AS revenue
FROM (
    SELECT file_path, sale_price, CASE
        WHEN verdict != 'ok' THEN 'refused'
        WHEN malformed THEN 'malformed'
        WHEN order_id IS NULL OR product_id IS NULL THEN 'null_key'
        ELSE 'loaded'
    END AS outcome
    FROM ${landed_fields} LEFT JOIN ${csv_read_order_items} USING (record_id)
    WHERE table_name = 'order_items'
)
GROUP BY ALL
