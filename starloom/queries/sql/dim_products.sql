SELECT * EXCLUDE (cost, distribution_center_id) FROM ${keyed_products}
