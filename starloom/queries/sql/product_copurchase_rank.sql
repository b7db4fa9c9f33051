WITH RECURSIVE edges AS (
    SELECT *, pair_orders / sum(pair_orders) OVER (PARTITION BY product_a) AS part FROM ${product_pairs}
), nodes AS (
    SELECT product_a AS product_id, count(*) AS neighbour_count, count(*) OVER () AS n FROM edges GROUP BY product_a
), ranks(step, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, product_b, n, 0.15::DOUBLE / n + 0.85 * sum(score * part)
    FROM ranks JOIN edges ON product_a = product_id
    WHERE step < 10
    GROUP BY step, product_b, n
)
SELECT product_id, neighbour_count, score FROM ranks JOIN nodes USING (product_id) WHERE step = 10
