FROM (
    SELECT user_key, user_id, email, gender, latitude, longitude,
        if(NOT ${email_ok}, ['email'], []) || if(gender NOT IN ('M', 'F'), ['gender'], [])
        || if(abs(latitude) > 90, ['latitude'], []) || if(abs(longitude) > 180, ['longitude'], []) AS failed_columns
    FROM ${dim_users}
)
WHERE failed_columns != []
