SELECT order_id, product_id, created_at, list_sort(list_distinct([
    if(shipped_at < created_at, 'shipped_before_ordered', NULL),
    if(delivered_at < shipped_at, 'delivered_before_shipped', NULL),
    if(returned_at < delivered_at, 'returned_before_delivered', NULL),
    if(delivered_at IS NOT NULL AND shipped_at IS NULL, 'delivered_unshipped', NULL),
    if(returned_at IS NOT NULL AND delivered_at IS NULL, 'returned_undelivered', NULL),
    if(sale_price > 0 AND isfinite(sale_price), NULL, 'no_positive_price'),
    if(NOT list_contains(fitting, nullif(lower(trim(status, ' ')), '')), 'status_against_dates', NULL)
])) AS problems
FROM (
    SELECT *, CASE
        WHEN returned_at IS NOT NULL THEN ['returned']
        WHEN delivered_at IS NOT NULL THEN ['complete']
        WHEN shipped_at IS NOT NULL THEN ['shipped']
        ELSE ['processing', 'cancelled']
    END AS fitting
    FROM ${silver_order_items}
)
WHERE len(problems) > 0
