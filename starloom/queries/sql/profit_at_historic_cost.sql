WITH versions AS (
    SELECT *, valid_from = min(valid_from) OVER (PARTITION BY product_id) AS is_first FROM ${product_history}
)
SELECT strftime(created_at, '%Y-%m') AS yyyy_mm, count(*) AS line_count,
    count(*) FILTER (line.cost != versions.cost) AS restated_lines,
    sum(sale_price::DOUBLE - line.cost::DOUBLE) AS current_profit,
    sum(sale_price::DOUBLE - versions.cost::DOUBLE) AS historic_profit
FROM ${product_lines} line JOIN versions USING (product_id)
WHERE (is_first OR valid_from <= created_at) AND (valid_to IS NULL OR created_at < valid_to)
    AND created_at IS NOT NULL AND sale_price IS NOT NULL AND line.cost IS NOT NULL AND versions.cost IS NOT NULL
GROUP BY ALL
