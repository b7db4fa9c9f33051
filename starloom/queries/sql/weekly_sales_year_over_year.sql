WITH weekly AS (
    SELECT category, iso_year, iso_week_of_year, sum(${cents})::BIGINT AS revenue_cents
    FROM ${product_lines} JOIN ${dim_date} ON created_at = date_actual
    GROUP BY ALL
)
SELECT this.*, earlier.revenue_cents AS prior_cents,
    if(prior_cents > 0, this.revenue_cents / prior_cents, NULL) AS ratio
FROM weekly this
LEFT JOIN weekly earlier ON earlier.category IS NOT DISTINCT FROM this.category
    AND earlier.iso_year = this.iso_year - 1 AND earlier.iso_week_of_year = this.iso_week_of_year
