SELECT table_name, entity_id, list(column_name ORDER BY column_name) AS changed_columns,
    earlier.key AS old_key, later.key AS new_key, earlier.key = later.key AS collision
FROM ${entity_cells snapshot=prev} earlier JOIN ${entity_cells} later USING (table_name, entity_id, column_name)
WHERE earlier.value IS DISTINCT FROM later.value
GROUP BY table_name, entity_id, earlier.key, later.key
