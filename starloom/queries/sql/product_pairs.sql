-- Every ordered pair of products with the number of orders that hold both.
WITH lines AS ${silver_order_items}
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id != b.product_id
GROUP BY ALL
