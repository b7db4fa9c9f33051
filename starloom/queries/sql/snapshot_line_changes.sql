SELECT line.order_id, line.product_id, change,
    if(change != 'update', [], if(t.created_at IS DISTINCT FROM s.created_at, ['created_at'], [])
        || if(t.delivered_at IS DISTINCT FROM s.delivered_at, ['delivered_at'], [])
        || if(t.returned_at IS DISTINCT FROM s.returned_at, ['returned_at'], [])
        || if(t.sale_price IS DISTINCT FROM s.sale_price, ['sale_price'], [])
        || if(t.shipped_at IS DISTINCT FROM s.shipped_at, ['shipped_at'], [])
        || if(t.status IS DISTINCT FROM s.status, ['status'], [])
        || if(t.user_id IS DISTINCT FROM s.user_id, ['user_id'], [])) AS changed_columns,
    t.status AS old_status, line.user_id, line.status, line.shipped_at, line.delivered_at, line.returned_at,
    line.sale_price, line.created_at
FROM (
    SELECT *, coalesce(s, t) AS line,
        CASE WHEN t IS NULL THEN 'insert' WHEN s IS NULL THEN 'delete' ELSE 'update' END AS change
    FROM (SELECT l AS t FROM ${silver_order_items snapshot=prev} l)
    FULL JOIN (SELECT l AS s FROM ${silver_order_items} l) ON t.order_id = s.order_id AND t.product_id = s.product_id
    WHERE t IS DISTINCT FROM s
)
