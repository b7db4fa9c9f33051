SELECT md5(concat_ws(',', product_id, ${float_text of=cost}, category, name, brand, department, sku,
    distribution_center_id)) AS product_key, *
FROM ${silver_products}
