SELECT column_name, key_value, count(*) AS estimated_rows, (SELECT count(*) FROM shop_order_items) AS total_rows
FROM (SELECT product_id, user_id, order_id FROM shop_order_items) UNPIVOT (key_value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, key_value
HAVING 100 * count(*) >= (SELECT count(*) FROM shop_order_items)
