-- Each run is worked out from the run in which every staged row arrives. A user holds a login from their own
-- arrival until a rival with a better claim arrives. A product's versions cover all times up to their end.
WITH runs (run_no, ends) AS (
    VALUES (1, TIMESTAMP '2023-10-01'), (2, TIMESTAMP '2024-01-01'), (3, TIMESTAMP 'infinity')
),
holders AS (
    SELECT run_no, object_id AS user_key
    FROM first_users
    JOIN runs ON fetched_at < ends
    WHERE name IS NOT NULL AND login IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_no, login ORDER BY update_ts DESC, object_id DESC) = 1
),
known_restaurants AS (
    SELECT run_no, object_id AS restaurant_key
    FROM first_restaurants
    JOIN runs ON fetched_at < ends
    WHERE restaurant_name IS NOT NULL
),
known_products AS (
    SELECT run_no, product_id, greatest(max(active_from), TIMESTAMP '2099-12-31') AS covered_until
    FROM sound_menu_items
    JOIN known_restaurants USING (restaurant_key)
    GROUP BY ALL
),
order_runs AS (
    SELECT
        order_key, min(run_no) AS staged_run,
        min(run_no) FILTER (holders.user_key IS NOT NULL AND known_restaurants.restaurant_key IS NOT NULL)
            AS loaded_run
    FROM sound_orders
    JOIN first_orders ON object_id = order_key
    JOIN runs ON fetched_at < ends
    LEFT JOIN holders USING (run_no, user_key)
    LEFT JOIN known_restaurants USING (run_no, restaurant_key)
    GROUP BY order_key
),
fates AS (
    SELECT 'dim_orders' AS job, staged_run, loaded_run FROM order_runs
    UNION ALL
    SELECT
        'fact_product_sales', min(run_no),
        min(run_no) FILTER (run_no >= loaded_run AND order_date < covered_until)
    FROM sound_lines
    JOIN runs ON event_ts < ends
    LEFT JOIN order_runs ON order_key = order_id
    LEFT JOIN known_products USING (run_no, product_id)
    GROUP BY event_id, line_no
    UNION ALL
    SELECT 'fact_deliveries', min(run_no), min(run_no) FILTER (courier.fetched_at < ends)
    FROM ranked_deliveries AS delivery
    JOIN runs ON delivery.fetched_at < ends
    LEFT JOIN first_couriers AS courier USING (courier_id)
    WHERE place = 1 AND year(delivery_ts) BETWEEN 2022 AND 2499
    GROUP BY order_id
)
SELECT
    run_no, job, count(*) FILTER (loaded_run = run_no) AS rows_added,
    count(*) FILTER (loaded_run <= run_no) AS rows_stored,
    count(*) FILTER (staged_run <= run_no) - rows_stored AS rows_pending
FROM (SELECT run_no, unnest(['dim_orders', 'fact_product_sales', 'fact_deliveries']) AS job FROM runs)
LEFT JOIN fates USING (job)
GROUP BY run_no, job
