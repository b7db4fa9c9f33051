SELECT distribution_center_id, stage, coalesce(len(sorted), 0) AS line_count, negative_lines,
    list_avg(sorted) AS mean_days, sorted[(50 * len(sorted) + 99) // 100]::INTEGER AS median_days,
    sorted[(90 * len(sorted) + 99) // 100]::INTEGER AS p90_days
FROM (
    SELECT distribution_center_id, stage, list(days ORDER BY days) FILTER (days >= 0) AS sorted,
        count(*) FILTER (days < 0) AS negative_lines
    FROM (
        SELECT distribution_center_id, unnest(['ship', 'deliver', 'return']) AS stage,
            unnest([shipped_at - created_at, delivered_at - shipped_at, returned_at - delivered_at]) AS days
        FROM ${product_lines}
    )
    WHERE days IS NOT NULL
    GROUP BY ALL
)
