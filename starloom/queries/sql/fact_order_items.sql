SELECT * EXCLUDE (product_id) FROM ${stream_upsert_fact}
