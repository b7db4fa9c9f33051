WITH cells AS (
    FROM (SELECT 'order_items' AS table_name, status FROM ${silver_order_items})
    UNPIVOT (spelling FOR column_name IN (status))
    UNION ALL
    FROM (SELECT 'products' AS table_name, category, brand, department FROM ${silver_products})
    UNPIVOT (spelling FOR column_name IN (category, brand, department))
    UNION ALL
    FROM (SELECT 'users' AS table_name, country, gender, traffic_source FROM ${silver_users})
    UNPIVOT (spelling FOR column_name IN (country, gender, traffic_source))
)
SELECT *, first_value(spelling) OVER word AS usual_spelling, first_value(row_count) OVER word AS usual_rows
FROM (SELECT *, count(*) AS row_count FROM cells WHERE trim(spelling, ' ') != '' GROUP BY ALL)
WINDOW word AS (
    PARTITION BY table_name, column_name,
        translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling != usual_spelling
