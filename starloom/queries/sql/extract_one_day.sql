FROM shop_order_items
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE ${utc_day of=created_at} = DATE '2025-06-30')
