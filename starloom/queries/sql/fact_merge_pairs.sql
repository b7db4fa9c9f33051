-- Each stored fact t with the staged fact s that matches it, and the row that the merge leaves.
SELECT t, s, CASE
    WHEN t IS NULL OR s IS NULL THEN coalesce(t, s)
    ELSE struct_update(s, user_key := t.user_key, distribution_center_key := t.distribution_center_key)
END AS merged
FROM (SELECT f AS t FROM ${fact_order_items snapshot=prev} f)
FULL JOIN (SELECT f AS s FROM ${fact_order_items} f)
    ON t.order_id = s.order_id
    AND if(t.created_at_partition >= DATE '2015-01-01', t.product_key, NULL)
        = if(s.created_at_partition >= DATE '2015-01-01', s.product_key, NULL)
