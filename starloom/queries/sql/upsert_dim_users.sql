WITH source AS ${dim_users}
FROM source UNION ALL FROM ${dim_users snapshot=prev} ANTI JOIN source USING (user_key)
