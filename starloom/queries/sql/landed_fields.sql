-- Every landed record with its unquoted fields, which are null if its quoting is broken.
SELECT record_id, file_path, table_name, verdict, if(header_line != '', string_split(header_line, ','), []) AS header,
    CASE WHEN regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
    END AS fields
FROM raw_records JOIN raw_files USING (file_path) JOIN ${raw_header_check} USING (file_path)
