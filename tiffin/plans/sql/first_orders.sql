-- The version of each order that staging keeps.
SELECT *
FROM order_docs
WHERE update_ts > TIMESTAMP '2022-01-01'
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY fetched_at, update_ts) = 1
