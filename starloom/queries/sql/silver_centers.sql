FROM (
    SELECT id AS distribution_center_id, nullif(name, '') AS name,
        ${float32 of=latitude} AS latitude, ${float32 of=longitude} AS longitude
    FROM ${snapshot}_centers
    WHERE id IS NOT NULL
)
QUALIFY 1 = row_number() OVER (PARTITION BY distribution_center_id ORDER BY name DESC, latitude DESC, longitude DESC)
