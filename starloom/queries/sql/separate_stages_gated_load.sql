WITH checks AS (
    SELECT false AS later, * FROM ${gold_quality_gate snapshot=prev} UNION ALL SELECT true, * FROM ${gold_quality_gate}
), verdicts AS (
    SELECT later, table_name, count(*) FILTER (NOT success)::INTEGER AS failed_checks,
        bool_and(bool_and(success)) OVER (PARTITION BY later) AS passed
    FROM checks
    GROUP BY later, table_name
), held AS (FROM ${gold_rows snapshot=prev} WHERE (SELECT bool_and(passed) FROM verdicts WHERE NOT later)),
offered AS ${gold_rows}, counts AS (
    SELECT table_name, count(*) FILTER (kind = 'held') AS kept, count(*) FILTER (kind = 'new') AS added,
        count(*) FILTER (kind = 'failing') AS failing
    FROM (
        SELECT table_name, 'held' AS kind FROM held
        UNION ALL SELECT table_name, 'new' FROM offered ANTI JOIN held USING (table_name, key) WHERE passes
        UNION ALL SELECT table_name, 'failing' FROM offered WHERE NOT passes
    )
    GROUP BY table_name
)
SELECT attempt, table_name,
    CASE WHEN passed AND attempt > 2 THEN 'already_loaded' WHEN passed OR attempt = 4 THEN 'loaded' ELSE 'refused' END
        AS outcome,
    failed_checks, if(attempt = 4, coalesce(failing, 0), 0) AS quarantined_rows,
    coalesce(kept + if(later AND (passed OR attempt = 4), added, 0), 0) AS warehouse_rows
FROM (VALUES (1), (2), (3), (4)) attempts(attempt)
JOIN verdicts ON later = (attempt > 1)
LEFT JOIN counts USING (table_name)
