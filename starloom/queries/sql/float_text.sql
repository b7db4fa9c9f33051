-- The shortest decimal that reads back as the same 32-bit float.
CASE
    WHEN isinf(${of}) THEN if(${of} < 0, '-Infinity', 'Infinity')
    WHEN ${of} = 0 THEN if(signbit(${of}), '-0.0', '0.0')
    WHEN abs(${of}) >= 0.001::FLOAT AND abs(${of}) < 1e7 THEN
        [text FOR text IN [printf('%.' || n || 'f', ${of}::DOUBLE) FOR n IN range(1, 13)] IF text::FLOAT = ${of}][1]
    ELSE regexp_replace(
        [text FOR text IN [printf('%.' || n || 'E', ${of}::DOUBLE) FOR n IN range(1, 9)]
            IF try_cast(text AS FLOAT) = ${of}][1],
        'E\+?(-?)0*', 'E\1')
END
