SELECT item.id, item.order_id, item.created_at AS item_created_at, max(header.created_at) AS order_created_at,
    count(header.created_at) > 0 AS matched
FROM shop_order_items item
LEFT JOIN shop_orders header ON header.order_id = item.order_id
    AND epoch_us(item.created_at) - epoch_us(header.created_at) BETWEEN 0 AND 3_600_000_000
WHERE item.id IS NOT NULL AND item.order_id IS NOT NULL AND item.created_at IS NOT NULL
GROUP BY ALL
