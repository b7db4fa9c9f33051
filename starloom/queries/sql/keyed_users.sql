SELECT md5(concat_ws(',', user_id, email, age, gender, state, street_address, postal_code, city, country,
    ${float_text of=latitude}, ${float_text of=longitude}, traffic_source, timezone('UTC', created_at),
    username)) AS user_key, *
FROM ${silver_users}
