WITH later AS ${counted_lines}, merged AS (
    FROM later UNION ALL FROM ${counted_lines snapshot=prev} ANTI JOIN later USING (order_id, product_id)
)
SELECT created_at AS created_at_partition, count(*) AS fact_rows, count(*) FILTER (NOT listed) AS unkeyed_rows,
    sum(total_sale_price) AS revenue
FROM merged
GROUP BY ALL
