SELECT id, nullif(COLUMNS('^(first_name|last_name|email)$'), ''), age,
    nullif(COLUMNS('^(gender|state|street_address|postal_code|city|country)$'), ''),
    if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude,
    nullif(traffic_source, '') AS traffic_source, created_at, nullif(user_geom, '') AS user_geom
FROM shop_users
