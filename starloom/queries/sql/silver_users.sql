FROM (
    SELECT id AS user_id, nullif(email, '') AS email, try_cast(age AS INTEGER) AS age,
        nullif(COLUMNS('^(gender|state|street_address|postal_code|city|country)$'), ''),
        ${float32 of=latitude} AS latitude, ${float32 of=longitude} AS longitude,
        nullif(traffic_source, '') AS traffic_source, created_at,
        concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')) AS username
    FROM ${snapshot}_users
    WHERE id IS NOT NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY email DESC, age DESC, gender DESC, state DESC, street_address DESC, postal_code DESC, city DESC,
        country DESC, latitude DESC, longitude DESC, traffic_source DESC, created_at DESC, username DESC)
