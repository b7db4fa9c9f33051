WITH pairs AS (
    SELECT *, t IS NOT NULL AND t.created_at_partition IS DISTINCT FROM merged.created_at_partition AS moved
    FROM ${fact_merge_pairs}
), sides AS (
    SELECT t.created_at_partition AS created_at_partition, true AS is_before, * FROM pairs WHERE t IS NOT NULL
    UNION ALL
    SELECT merged.created_at_partition, false, * FROM pairs
)
SELECT created_at_partition,
    count(*) FILTER (is_before) AS rows_before,
    count(*) FILTER (t IS NULL) AS inserted_rows,
    count(*) FILTER (is_before AND NOT moved AND t IS DISTINCT FROM merged) AS updated_rows,
    count(*) FILTER (NOT is_before AND moved) AS moved_in,
    count(*) FILTER (is_before AND moved) AS moved_out,
    count(*) FILTER (NOT is_before) AS rows_after
FROM sides
GROUP BY created_at_partition
HAVING inserted_rows + updated_rows + moved_in + moved_out > 0
