SELECT table_name, len(actual)::INTEGER AS column_count,
    list_sort([name FOR name IN declared IF name NOT IN actual]) AS missing,
    list_sort([name FOR name IN actual IF name NOT IN declared]) AS unexpected,
    list_sort(actual) = list_sort(declared) AS success
FROM (SELECT table_name, list(column_name) AS actual FROM ${source_columns} GROUP BY ALL)
JOIN ${declared_columns} USING (table_name)
