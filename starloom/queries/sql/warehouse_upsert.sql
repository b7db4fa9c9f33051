WITH pairs AS (
    SELECT 'fact_order_items' AS table_name, t IS NOT NULL AS held, s IS NOT NULL AS staged,
        t IS DISTINCT FROM merged AS differs
    FROM ${fact_merge_pairs}
    UNION ALL
    SELECT table_name, t.content IS NOT NULL, s.content IS NOT NULL, t.content != s.content
    FROM ${dimension_rows snapshot=prev} t FULL JOIN ${dimension_rows} s USING (table_name, key)
)
SELECT table_name,
    count(*) FILTER (held) AS rows_before,
    count(*) FILTER (staged) AS staged_rows,
    count(*) FILTER (held AND staged) AS matched_rows,
    count(*) FILTER (held AND staged AND differs) AS changed_rows,
    count(*) FILTER (NOT held) AS inserted_rows,
    count(held) AS rows_after
FROM unnest(['fact_order_items', 'dim_products', 'dim_users', 'dim_distributions']) names(table_name)
LEFT JOIN pairs USING (table_name)
GROUP BY table_name
