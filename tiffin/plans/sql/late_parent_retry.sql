WITH arrivals AS (
    SELECT
        order_id, courier_id AS courier_key, delivery.fetched_at AS staged_run,
        CASE WHEN courier.fetched_at IS NOT NULL THEN greatest(delivery.fetched_at, courier.fetched_at) END
            AS loaded_run
    FROM ranked_deliveries AS delivery
    LEFT JOIN first_couriers AS courier USING (courier_id)
    WHERE place = 1 AND year(delivery_ts) BETWEEN 2022 AND 2499
)
SELECT
    order_id, courier_key,
    1 + CAST(COLUMNS('.*_run') >= TIMESTAMP '2023-10-01' AS INTEGER)
        + CAST(COLUMNS('.*_run') >= TIMESTAMP '2024-01-01' AS INTEGER) AS '\0'
FROM arrivals
