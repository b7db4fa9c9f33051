SELECT table_name, column_name, count(content) AS row_count, count(content) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(column_type = 'VARCHAR', count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
    if(column_type = 'VARCHAR', max(length(value)), NULL)::INTEGER AS max_length
FROM ${source_columns} LEFT JOIN ${source_cells} USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
