SELECT record_id, ${read_integer at=1} AS id, ${read_integer at=2} AS order_id, ${read_integer at=3} AS user_id,
    ${read_integer at=4} AS product_id, ${read_integer at=5} AS inventory_item_id, texts[6] AS status,
    ${read_time at=7} AS created_at, ${read_time at=8} AS shipped_at, ${read_time at=9} AS delivered_at,
    ${read_time at=10} AS returned_at, ${read_float at=11} AS sale_price,
    texts IS NULL OR len(texts) != 11 OR list_count(texts) > list_count([status]) + list_count([sale_price])
        + list_count([id, order_id, user_id, product_id, inventory_item_id])
        + list_count([created_at, shipped_at, delivered_at, returned_at]) AS malformed
FROM (SELECT record_id, fields AS texts FROM ${landed_fields} WHERE table_name = 'order_items' AND verdict = 'ok')
