SELECT line.*, dates.created_at, 1 AS item_quantity
FROM (
    SELECT order_id, product_id, user_id, nullif(status, '') AS status,
        ${utc_day of=shipped_at} AS shipped_at,
        ${utc_day of=delivered_at} AS delivered_at,
        ${utc_day of=returned_at} AS returned_at,
        ${float32 of=sale_price} AS sale_price
    FROM ${snapshot}_order_items
    WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM ${snapshot}_orders)
) line
LEFT JOIN ${silver_order_dates} dates USING (order_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY returned_at DESC, delivered_at DESC, shipped_at DESC, sale_price DESC, status DESC, user_id DESC)
