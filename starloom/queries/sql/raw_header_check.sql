WITH paths AS (
    SELECT file_path, if(header_line != '', string_split(header_line, ','), []) AS header,
        regexp_extract(file_path, '^raw/(\d{4}/\d\d/\d\d)/(\w+)\.csv$', ['day', 'name']) AS part,
        try_strptime(part['day'], '%Y/%m/%d')::DATE AS day
    FROM raw_files
), compared AS (
    SELECT *,
        list_sort([name FOR name IN declared IF name NOT IN header]) AS missing,
        list_sort(list_distinct([name FOR name IN header IF name NOT IN declared])) AS surplus
    FROM paths LEFT JOIN ${declared_columns} ON part.name = table_name AND day IS NOT NULL
)
SELECT file_path, if(table_name IS NULL, NULL, day) AS snapshot_date, table_name, missing,
    if(table_name IS NULL, NULL, surplus) AS unexpected, CASE
        WHEN table_name IS NULL THEN 'stray'
        WHEN missing != [] OR surplus != [] THEN 'mismatch'
        WHEN list_unique(header) < len(header) THEN 'repeated'
        WHEN header != declared THEN 'reordered'
        ELSE 'ok'
    END AS verdict
FROM compared
