-- The line of each user that staging keeps.
SELECT *
FROM user_lines
WHERE object_id IS NOT NULL AND update_ts > TIMESTAMP '2022-01-01'
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY fetched_at, update_ts, doc) = 1
