SELECT center.distribution_center_id, center.name, count(order_id) AS line_count, count(returned_at) AS returned_lines,
    returned_lines / nullif(line_count, 0) AS return_rate,
    sum(sale_price::DOUBLE) FILTER (returned_at IS NOT NULL) AS returned_revenue
FROM ${silver_centers} center
FULL JOIN ${product_lines} line ON line.distribution_center_id = center.distribution_center_id
GROUP BY center.distribution_center_id, center.name
