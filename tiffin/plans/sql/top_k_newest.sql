SELECT
    CAST(row_number() OVER (ORDER BY update_ts DESC, object_id) AS INTEGER) AS place, object_id, update_ts,
    final_status
FROM latest_orders
WHERE update_ts > TIMESTAMP '2022-01-01'
QUALIFY place <= 1000
