SELECT distribution_center_id, date_actual, count(*) AS in_transit,
    count(*) FILTER (date_actual - shipped_at > 14) AS overdue, max(date_actual - shipped_at)::INTEGER AS oldest_days
FROM ${product_lines}
JOIN ${dim_date} ON shipped_at <= date_actual AND coalesce(delivered_at, DATE '9999-12-31') > date_actual
WHERE date_actual <= DATE '2025-06-30'
GROUP BY ALL
