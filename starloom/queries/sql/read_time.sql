CASE WHEN regexp_full_match(texts[${at}],
    '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?( UTC|[+-]\d\d:\d\d)?')
    THEN try_cast(regexp_replace(texts[${at}], '( \d\d:\d\d:[\d.]+)( UTC)?$', '\1+00:00') AS TIMESTAMPTZ)
END
