SELECT distribution_center_id, country, count(*) AS line_count, avg(${haversine_km}) AS mean_km,
    max(${haversine_km}) AS max_km
FROM ${product_lines}
JOIN (FROM ${silver_users} WHERE ${usable_position}) u USING (user_id)
JOIN (FROM ${silver_centers} WHERE ${usable_position}) c USING (distribution_center_id)
GROUP BY ALL
