WITH source AS ${dim_products}
FROM source UNION ALL FROM ${dim_products snapshot=prev} ANTI JOIN source USING (product_key)
