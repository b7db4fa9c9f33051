FROM (
    SELECT order_id, max(num_of_item) AS declared_units, count(DISTINCT [id]) FILTER (is_item) AS found_units, CASE
        WHEN bool_and(is_item) THEN 'no_header'
        WHEN found_units = 0 THEN 'no_items'
        WHEN declared_units != found_units THEN 'unit_count'
        WHEN count(DISTINCT user_id) > 1 THEN 'buyer'
    END AS problem
    FROM (SELECT *, false AS is_item FROM shop_orders UNION ALL BY NAME SELECT *, true AS is_item FROM shop_order_items)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
WHERE problem IS NOT NULL
