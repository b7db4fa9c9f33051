SELECT table_name, column_name, count(number) AS filled_rows,
    count(number) FILTER (try_cast(number AS INTEGER) IS NULL) AS overflow_rows,
    count(DISTINCT number) FILTER (try_cast(number AS INTEGER) IS NULL) AS overflow_values,
    min(number) AS min_value, max(number) AS max_value
FROM ${source_columns}
LEFT JOIN (SELECT *, try_cast(value AS BIGINT) AS number FROM ${source_cells}) USING (table_name, column_name)
WHERE column_type = 'BIGINT'
GROUP BY ALL
