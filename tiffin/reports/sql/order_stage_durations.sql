WITH steps AS (
    SELECT object_id, restaurant.id AS restaurant_key, generate_subscripts(statuses, 1) AS step_no, unnest(statuses) AS step
    FROM latest_orders
),
moves AS (
    SELECT
        restaurant_key, step.status AS from_status, lead(step.status) OVER history AS to_status,
        (lead(epoch_us(step.ts)) OVER history - epoch_us(step.ts)) / 1e6 AS seconds
    FROM steps
    WHERE restaurant_key IS NOT NULL AND step.status IS NOT NULL AND step.ts IS NOT NULL
    WINDOW history AS (PARTITION BY object_id ORDER BY step.ts, step_no)
)
SELECT
    restaurant_key, from_status, to_status, count(*) AS transitions, avg(seconds) AS mean_seconds,
    max(seconds) AS max_seconds
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
