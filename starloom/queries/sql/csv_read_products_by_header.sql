SELECT record_id, ${read_integer at=1} AS id, ${read_float at=2} AS cost, texts[3] AS category, texts[4] AS name,
    texts[5] AS brand, ${read_float at=6} AS retail_price, texts[7] AS department, texts[8] AS sku,
    ${read_integer at=9} AS distribution_center_id,
    fields IS NULL OR len(fields) != len(header) OR list_count(list_select(texts, [1, 2, 6, 9]))
        > list_count([id, distribution_center_id]) + list_count([cost, retail_price]) AS malformed
FROM (
    SELECT *, [fields[list_position(header, wanted)] FOR wanted IN declared] AS texts
    FROM ${landed_fields} JOIN ${declared_columns} USING (table_name)
    WHERE table_name = 'products'
)
