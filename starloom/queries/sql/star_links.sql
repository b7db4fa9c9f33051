-- How the facts of a table ``fact`` link to the keys of a table ``members``.
WITH uses AS (
    SELECT unnest(['dim_products', 'dim_users', 'dim_distributions']) AS table_name,
        unnest([product_key, user_key, distribution_center_key]) AS key
    FROM fact
)
SELECT name AS table_name,
    (SELECT count(*) FROM members WHERE table_name = name) AS dim_rows,
    (SELECT count(*) FROM members SEMI JOIN uses USING (table_name, key) WHERE table_name = name) AS referenced_rows,
    (SELECT count(*) FROM uses SEMI JOIN members USING (table_name, key) WHERE table_name = name) AS linked_facts,
    (SELECT count(*) FROM uses WHERE table_name = name AND key IS NULL) AS unlinked_facts
FROM unnest(['dim_products', 'dim_users', 'dim_distributions']) names(name)
