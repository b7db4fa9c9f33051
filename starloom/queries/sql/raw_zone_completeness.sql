WITH proper AS (FROM ${raw_header_check} WHERE verdict != 'stray'), expected AS (
    SELECT day::DATE AS snapshot_date, unnest((SELECT list(table_name) FROM ${declared_columns})) AS table_name
    FROM (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS day FROM proper)
)
SELECT snapshot_date, table_name,
    CASE WHEN verdict IS NULL THEN 'missing' WHEN verdict = 'ok' THEN 'ready' ELSE 'refused' END AS state,
    (SELECT count(*) FROM raw_records r WHERE r.file_path = proper.file_path) AS record_count,
    count(*) FILTER (verdict = 'ok') OVER (PARTITION BY snapshot_date) = 5 AS day_ready
FROM expected LEFT JOIN proper USING (snapshot_date, table_name)
