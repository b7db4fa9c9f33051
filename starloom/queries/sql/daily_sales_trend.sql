WITH lines AS (FROM ${product_lines} WHERE ${in_calendar}), daily AS (
    SELECT names.department, date_actual, is_weekend, yyyy_mm, count(order_id) AS line_count,
        coalesce(sum(sale_price::DOUBLE), 0) AS revenue
    FROM (SELECT DISTINCT department, min(created_at) OVER () AS first, max(created_at) OVER () AS last
        FROM lines) names
    JOIN ${dim_date} ON date_actual BETWEEN names.first AND names.last
    LEFT JOIN lines ON lines.department IS NOT DISTINCT FROM names.department AND created_at = date_actual
    GROUP BY ALL
)
SELECT * EXCLUDE (yyyy_mm),
    avg(revenue) OVER (PARTITION BY department ORDER BY date_actual ROWS 6 PRECEDING) AS average_7d,
    sum(revenue) OVER (PARTITION BY department, yyyy_mm ORDER BY date_actual) AS month_to_date
FROM daily
