WITH RECURSIVE lines AS ${silver_order_items}, held(product_ids, order_id) AS (
    SELECT [product_id], order_id FROM lines QUALIFY count(*) OVER (PARTITION BY product_id) >= 10
    UNION ALL
    SELECT product_ids || [product_id], order_id
    FROM held JOIN lines USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= 10
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS order_count,
    count(*) / (SELECT count(DISTINCT order_id) FROM lines) AS support
FROM held
GROUP BY product_ids
