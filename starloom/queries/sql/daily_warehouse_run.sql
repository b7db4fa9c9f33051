WITH checks AS (
    SELECT DATE '2025-05-31' AS run_date, * FROM ${gold_quality_gate snapshot=prev}
    UNION ALL SELECT DATE '2025-06-30', * FROM ${gold_quality_gate}
), runs AS (
    SELECT run_date, table_name, max(row_count) AS gold_rows, count(*) FILTER (NOT success)::INTEGER AS failed_checks,
        bool_and(bool_and(success)) OVER (PARTITION BY run_date) AS loaded
    FROM checks
    GROUP BY run_date, table_name
)
SELECT runs.*, CASE count(*) FILTER (loaded) OVER so_far
    WHEN 0 THEN 0
    WHEN 1 THEN max(gold_rows) FILTER (loaded) OVER so_far
    ELSE rows_after
END AS warehouse_rows
FROM runs JOIN ${warehouse_upsert} USING (table_name)
WINDOW so_far AS (PARTITION BY table_name ORDER BY run_date)
