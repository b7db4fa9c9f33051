WITH fact AS ${fact_order_items}, members AS ${dimension_rows}
FROM ${star_links}
