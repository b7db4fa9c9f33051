WITH target AS ${fact_order_items snapshot=prev}, source AS ${fact_order_items}
SELECT source.* REPLACE (
    if(target.order_id IS NULL, source.user_key, target.user_key) AS user_key,
    if(target.order_id IS NULL, source.distribution_center_key, target.distribution_center_key)
        AS distribution_center_key)
FROM source LEFT JOIN target ON source.order_id = target.order_id AND source.product_key = target.product_key
UNION ALL
FROM target ANTI JOIN source
    ON source.order_id = target.order_id AND source.product_key IS NOT DISTINCT FROM target.product_key
