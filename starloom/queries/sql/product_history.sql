WITH earlier AS ${silver_products snapshot=prev}, later AS ${silver_products}
SELECT *, DATE '2025-05-31' AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, DATE '2025-05-31', DATE '2025-06-30', false FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, DATE '2025-06-30', NULL, true FROM (FROM later EXCEPT FROM earlier)
