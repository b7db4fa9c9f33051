WITH RECURSIVE accounts AS (
    SELECT user_id, nullif(translate(trim(COLUMNS('^(email|street_address|postal_code|country)$'), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
    FROM ${silver_users}
), links AS (
    SELECT a.user_id AS here, b.user_id AS there FROM accounts a JOIN accounts b USING (email) WHERE email LIKE '%@%'
    UNION
    SELECT a.user_id, b.user_id FROM accounts a JOIN accounts b USING (street_address, postal_code, country)
), reach(user_id, reached) AS (
    SELECT user_id, user_id FROM accounts
    UNION
    SELECT user_id, there FROM reach JOIN links ON here = reached
)
SELECT user_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY user_id
