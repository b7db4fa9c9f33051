SELECT md5(user_id::VARCHAR) AS user_key, * FROM (
    SELECT unnest(coalesce(s, t)), CASE
        WHEN t IS NULL THEN 'inserted'
        WHEN s IS NULL THEN 'retained'
        WHEN s IS DISTINCT FROM t THEN 'updated'
        ELSE 'unchanged'
    END AS action
    FROM (SELECT u AS t FROM (SELECT * EXCLUDE (user_key) FROM ${dim_users snapshot=prev}) u)
    FULL JOIN (SELECT u AS s FROM (SELECT * EXCLUDE (user_key) FROM ${dim_users}) u) ON t.user_id = s.user_id
)
