SELECT table_name, key_value, row_count, version_count,
    coalesce(list(column_name ORDER BY column_name) FILTER (differs), []) AS differing_columns
FROM (
    SELECT table_name, key_value, column_name, count(*) AS row_count, count(DISTINCT content) AS version_count,
        count(DISTINCT [value]) > 1 AS differs
    FROM ${source_cells}
    WHERE key_value IS NOT NULL
    GROUP BY ALL
)
WHERE row_count > 1
GROUP BY table_name, key_value, row_count, version_count
