WITH fact AS ${fact_order_items}
SELECT *,
    (SELECT count(*) FROM fact WHERE created_at = date_key) AS ordered_lines,
    (SELECT count(*) FROM fact WHERE shipped_at = date_key) AS shipped_lines,
    (SELECT count(*) FROM fact WHERE delivered_at = date_key) AS delivered_lines,
    (SELECT count(*) FROM fact WHERE returned_at = date_key) AS returned_lines
FROM ${dim_date}
