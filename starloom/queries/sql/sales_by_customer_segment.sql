SELECT grouping(country, gender, age_band)::INTEGER AS rolled_up, country, gender, age_band, count(*) AS line_count,
    count(DISTINCT user_id) AS buyer_count, sum(sale_price::DOUBLE) AS revenue
FROM ${silver_order_items}
LEFT JOIN (SELECT *, if(age BETWEEN 0 AND 119, age // 10 * 10, NULL) AS age_band FROM ${silver_users}) USING (user_id)
GROUP BY CUBE (country, gender, age_band)
HAVING line_count > 0
