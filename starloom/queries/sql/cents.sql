CASE WHEN isfinite(sale_price) THEN round(sale_price::DOUBLE * 100)::BIGINT ELSE 0 END
