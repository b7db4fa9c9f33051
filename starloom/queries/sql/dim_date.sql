SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS date_actual, day(d)::INTEGER AS day_of_month,
    month(d)::INTEGER AS month_number, year(d)::INTEGER AS year, dayname(d) AS day_name, monthname(d) AS month_name,
    quarter(d)::INTEGER AS quarter, 'Q' || quarter(d) || '-' || year(d) AS year_quarter, isodow(d) > 5 AS is_weekend,
    (dayofweek(d) + 1)::INTEGER AS day_of_week, dayofyear(d)::INTEGER AS day_of_year,
    strftime(d, '%U')::INTEGER AS week_of_year, date_trunc('month', d)::DATE AS first_day_of_month,
    last_day(d) AS last_day_of_month, strftime(d, '%Y-%m') AS yyyy_mm, week(d)::INTEGER AS iso_week_of_year,
    isoyear(d)::INTEGER AS iso_year, strftime(d, '%G-W%V') AS iso_year_week
FROM generate_series(DATE '2016-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(d)
