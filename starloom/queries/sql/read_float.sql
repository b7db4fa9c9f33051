CASE WHEN regexp_full_match(texts[${at}], '-?\d+(\.\d+)?([eE][+-]?\d+)?') AND isfinite(try_cast(texts[${at}] AS FLOAT))
    THEN try_cast(texts[${at}] AS FLOAT)
END
