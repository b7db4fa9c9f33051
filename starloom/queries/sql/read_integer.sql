CASE WHEN regexp_full_match(texts[${at}], '-?\d+') THEN try_cast(texts[${at}] AS BIGINT) END
