WITH earned AS (
    SELECT product_id, sum(${cents})::BIGINT AS revenue_cents
    FROM ${silver_products} LEFT JOIN ${silver_order_items} USING (product_id)
    GROUP BY ALL
), ranked AS (
    SELECT product_id, row_number() OVER best_first AS position, sum(revenue_cents) OVER best_first AS so_far,
        sum(revenue_cents) OVER () AS total
    FROM earned
    WHERE revenue_cents > 0
    WINDOW best_first AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, position, so_far / total AS cumulative_share, CASE
    WHEN position IS NULL THEN 'N'
    WHEN 100 * (so_far - revenue_cents) < 80 * total THEN 'A'
    WHEN 100 * (so_far - revenue_cents) < 95 * total THEN 'B'
    ELSE 'C'
END AS abc_class
FROM earned LEFT JOIN ranked USING (product_id)
