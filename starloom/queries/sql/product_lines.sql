FROM ${silver_order_items} LEFT JOIN ${silver_products} USING (product_id)
