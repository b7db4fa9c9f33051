WITH users AS ${silver_users}, distances AS (
    SELECT user_id, distribution_center_id, ${haversine_km} AS distance_km
    FROM (FROM users WHERE ${usable_position}) u, (FROM ${silver_centers} WHERE ${usable_position}) c
)
SELECT user_id, distribution_center_id, distance_km
FROM users LEFT JOIN distances USING (user_id)
QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY round(distance_km, 8), distribution_center_id)
