-- A row is sound if it breaks no rule, and placed if it has its parents too.
WITH counts (job, offered, sound, placed, loaded) AS (
    SELECT 'dim_restaurants', (SELECT count(*) FROM first_restaurants), count(*), count(*), count(*)
    FROM dim_restaurants
    UNION ALL
    SELECT
        'dim_timestamps', count(*), count(*) FILTER (year(ts) BETWEEN 2022 AND 2499) AS sound, sound,
        (SELECT count(*) FROM dim_timestamps)
    FROM calendar_moments
    UNION ALL
    SELECT 'dim_users', (SELECT count(*) FROM first_users), count(*), count(*), count(*) FROM dim_users
    UNION ALL
    SELECT 'dim_couriers', count(*), count(*), count(*), count(*) FROM dim_couriers
    UNION ALL
    SELECT
        'fact_deliveries', (SELECT count(*) FROM stg_deliveries), (SELECT count(*) FROM sound_deliveries),
        count(*), count(*)
    FROM fact_deliveries
    UNION ALL
    SELECT
        'dim_products', (SELECT count(*) FROM flatten_menu), count(*), count(restaurant_id),
        (SELECT count(*) FROM dim_products)
    FROM sound_menu_items
    LEFT JOIN dim_restaurants ON restaurant_id = restaurant_key
    UNION ALL
    SELECT
        'dim_orders', (SELECT count(*) FROM first_orders), (SELECT count(*) FROM sound_orders),
        count(*), count(*)
    FROM dim_orders
    UNION ALL
    SELECT
        'fact_product_sales', (SELECT count(*) FROM flatten_product_payments),
        (SELECT count(*) FROM sound_lines), count(*), count(*)
    FROM fact_product_sales
)
SELECT job, loaded AS rows_loaded, offered - sound AS rows_rejected, sound - placed AS rows_pending FROM counts
