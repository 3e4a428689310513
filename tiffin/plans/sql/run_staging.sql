WITH counts (job, rows_read, rows_valid, rows_new, rows_loaded) AS (
    SELECT
        'stg_bonus_ranks', count(*),
        count(*) FILTER (
            id < 0 OR length(rank_name) <= 2048 AND bonus_percent >= 0 AND min_payment_threshold IS NOT NULL
        ),
        (SELECT count(*) FROM stg_bonus_ranks), (SELECT count(*) FROM stg_bonus_ranks)
    FROM bonus_ranks
    UNION ALL
    SELECT
        'stg_bonus_users', count(*), count(*) FILTER (id < 0 OR order_user_id IS NOT NULL),
        (SELECT count(*) FROM stg_bonus_users), (SELECT count(*) FROM stg_bonus_users)
    FROM bonus_users
    UNION ALL
    SELECT
        'stg_bonus_events', count(*),
        count(*) FILTER (id < 0 OR event_ts IS NOT NULL AND event_type IS NOT NULL AND event_value IS NOT NULL),
        (SELECT count(*) FROM stg_bonus_events), (SELECT count(*) FROM stg_bonus_events)
    FROM bonus_outbox
    UNION ALL
    SELECT
        'stg_orders', count(*), count(update_ts), count(*) FILTER (update_ts > TIMESTAMP '2022-01-01'),
        (SELECT count(*) FROM first_orders)
    FROM order_docs
    UNION ALL
    SELECT
        'stg_restaurants', count(*), count(update_ts), count(*) FILTER (update_ts > TIMESTAMP '2022-01-01'),
        (SELECT count(*) FROM first_restaurants)
    FROM restaurant_docs
    UNION ALL
    SELECT
        'stg_users', count(*), count(object_id) FILTER (update_ts IS NOT NULL),
        count(object_id) FILTER (update_ts > TIMESTAMP '2022-01-01'), (SELECT count(*) FROM first_users)
    FROM user_lines
    UNION ALL
    SELECT
        'stg_couriers', count(*), count(courier_id || courier_name), count(courier_id || courier_name),
        (SELECT count(*) FROM first_couriers)
    FROM courier_feed
    UNION ALL
    SELECT
        'stg_deliveries', count(*), count(*) FILTER (reasons = ''),
        (SELECT count(*) FROM ranked_deliveries), (SELECT count(*) FROM stg_deliveries)
    FROM screened_deliveries
)
SELECT
    job, rows_read, rows_read - rows_valid AS rows_rejected, rows_valid - rows_new AS rows_old,
    rows_new - rows_loaded AS rows_repeated, rows_loaded
FROM counts
