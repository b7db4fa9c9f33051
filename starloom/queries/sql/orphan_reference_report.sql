WITH links(link, target, known) AS (
    SELECT 'item_order', order_id, order_id IN (SELECT order_id FROM shop_orders) FROM shop_order_items
    UNION ALL SELECT 'item_product', product_id, product_id IN (SELECT id FROM shop_products) FROM shop_order_items
    UNION ALL SELECT 'item_user', user_id, user_id IN (SELECT id FROM shop_users) FROM shop_order_items
    UNION ALL SELECT 'order_user', user_id, user_id IN (SELECT id FROM shop_users) FROM shop_orders
    UNION ALL SELECT 'product_center', distribution_center_id, distribution_center_id IN (SELECT id FROM shop_centers)
    FROM shop_products
)
SELECT names.link, count(links.link) AS child_rows, count(links.link) - count(target) AS null_rows,
    count(target) FILTER (known IS NOT true) AS orphan_rows,
    count(DISTINCT target) FILTER (known IS NOT true) AS orphan_ids
FROM unnest(['item_order', 'item_product', 'item_user', 'order_user', 'product_center']) names(link)
LEFT JOIN links ON names.link = links.link
GROUP BY ALL
