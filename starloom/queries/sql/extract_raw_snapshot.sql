SELECT table_name, column_name, count(content) AS row_count,
    count(content) FILTER (value IS NULL OR value = if(column_type = 'VARCHAR', '', 'nan')) AS null_count,
    if(column_type = 'VARCHAR', coalesce(sum(length(value)), 0), NULL)::BIGINT AS text_chars
FROM ${source_columns} LEFT JOIN (FROM ${source_cells} WHERE extracted) USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
