SELECT table_name, string_split(names, ' ') AS declared
FROM (VALUES
    ('orders', 'order_id user_id status gender created_at returned_at shipped_at delivered_at num_of_item'),
    ('order_items', 'id order_id user_id product_id inventory_item_id status created_at shipped_at delivered_at '
        || 'returned_at sale_price'),
    ('products', 'id cost category name brand retail_price department sku distribution_center_id'),
    ('users', 'id first_name last_name email age gender state street_address postal_code city country latitude '
        || 'longitude traffic_source created_at user_geom'),
    ('distribution_centers', 'id name latitude longitude distribution_center_geom')
) lists(table_name, names)
