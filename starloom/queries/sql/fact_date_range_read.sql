FROM ${fact_order_items} WHERE created_at_partition BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
