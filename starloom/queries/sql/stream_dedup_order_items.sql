SELECT DISTINCT * FROM shop_order_items
