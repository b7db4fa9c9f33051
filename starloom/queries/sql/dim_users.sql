SELECT user_key, user_id, username, * EXCLUDE (user_key, user_id, username, created_at) FROM ${keyed_users}
