-- A run starts from the greatest order time among the valid rows that the runs before it saw.
WITH runs (run_no, begins, ends) AS (
    VALUES
        (1, TIMESTAMP '-infinity', TIMESTAMP '2023-10-01'),
        (2, TIMESTAMP '2023-10-01', TIMESTAMP '2024-01-01'),
        (3, TIMESTAMP '2024-01-01', TIMESTAMP 'infinity')
),
cursors AS (
    SELECT run_no, ends, coalesce(max(order_ts), TIMESTAMP '2022-01-01') AS cursor_before
    FROM runs
    LEFT JOIN ranked_deliveries ON fetched_at < begins
    GROUP BY ALL
)
SELECT order_id, order_ts, courier_id, delivery_ts, rate, order_sum, tip_sum, run_no, cursor_before
FROM ranked_deliveries
JOIN cursors ON fetched_at < ends AND order_ts > cursor_before
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_no, place) = 1
