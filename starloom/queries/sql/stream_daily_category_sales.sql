SELECT ${utc_day of=created_at} AS sale_date, category, count(*) AS units,
    sum(sale_price) FILTER (isfinite(sale_price)) AS revenue
FROM (SELECT DISTINCT id, product_id, created_at, sale_price FROM shop_order_items WHERE created_at IS NOT NULL)
LEFT JOIN ${silver_products} USING (product_id)
GROUP BY ALL
