SELECT signup_month, count(*) AS row_count, count(*) FILTER (email_fails) AS bad_email,
    count(*) FILTER (gender_fails) AS bad_gender, count(*) FILTER (position_fails) AS bad_position,
    count(*) FILTER (email_fails OR gender_fails OR position_fails) AS bad_rows
FROM (
    SELECT date_trunc('month', ${utc_day of=created_at})::DATE AS signup_month,
        email != '' AND NOT ${email_ok} AS email_fails,
        gender NOT IN ('', 'M', 'F') AS gender_fails,
        NOT isnan(latitude) AND abs(latitude) > 90 OR NOT isnan(longitude) AND abs(longitude) > 180 AS position_fails
    FROM shop_users
)
GROUP BY ALL
