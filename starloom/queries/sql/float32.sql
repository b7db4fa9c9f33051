CASE WHEN isnan(${of}) THEN NULL ELSE coalesce(try_cast(${of} AS FLOAT), sign(${of}) * 'inf'::FLOAT) END
