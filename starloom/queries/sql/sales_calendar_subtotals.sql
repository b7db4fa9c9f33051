SELECT CASE grouping(year, quarter, month_number) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
    ELSE 'total' END AS level,
    year, quarter, month_number, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS buyer_count, sum(sale_price::DOUBLE) AS revenue
FROM ${silver_order_items} JOIN ${dim_date} ON created_at = date_actual
GROUP BY ROLLUP (year, quarter, month_number)
