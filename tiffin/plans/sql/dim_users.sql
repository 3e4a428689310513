SELECT object_id AS user_id, name AS user_name, login AS user_login
FROM first_users
WHERE name IS NOT NULL AND login IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY login ORDER BY update_ts DESC, object_id DESC) = 1
