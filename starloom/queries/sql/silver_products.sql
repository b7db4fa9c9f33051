FROM (
    SELECT id AS product_id, ${float32 of=cost} AS cost,
        nullif(COLUMNS('^(category|name|brand|department|sku)$'), ''), distribution_center_id
    FROM ${snapshot}_products
    WHERE id IS NOT NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id
    ORDER BY cost DESC, category DESC, name DESC, brand DESC, department DESC, sku DESC, distribution_center_id DESC)
