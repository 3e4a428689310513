WITH arrivals AS (
    SELECT *, if(fetched_at < TIMESTAMP '2024-01-01', 1, 2) AS run
    FROM (
        SELECT 'order' AS kind, * FROM order_docs
        UNION ALL BY NAME SELECT 'restaurant' AS kind, * FROM restaurant_docs
        UNION ALL BY NAME SELECT 'user' AS kind, * FROM user_lines
    )
    WHERE object_id IS NOT NULL AND update_ts > TIMESTAMP '2022-01-01'
    QUALIFY row_number() OVER (PARTITION BY kind, object_id, run ORDER BY update_ts DESC, fetched_at DESC, doc DESC) = 1
),
staged AS (
    SELECT * FROM arrivals
    QUALIFY coalesce(update_ts > lag(update_ts) OVER (PARTITION BY kind, object_id ORDER BY run), true)
),
-- What staging holds after each run.
held AS (
    SELECT * FROM (SELECT *, unnest(range(run, 3)) AS after_run FROM staged)
    QUALIFY run = max(run) OVER (PARTITION BY kind, object_id, after_run)
),
claims AS (
    SELECT after_run AS run, login, object_id FROM held
    WHERE kind = 'user' AND name IS NOT NULL AND login IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after_run, login ORDER BY update_ts DESC, object_id DESC) = 1
),
known_users AS (
    SELECT after_run, object_id AS user_key FROM (SELECT *, unnest(range(run, 3)) AS after_run FROM claims)
    QUALIFY run = max(run) OVER (PARTITION BY login, after_run)
),
known_restaurants AS (
    SELECT object_id AS restaurant_key, min(run) AS since_run, arg_max(restaurant_name, run) AS payee_name
    FROM staged WHERE kind = 'restaurant' AND restaurant_name IS NOT NULL GROUP BY 1
),
known_products AS (
    SELECT item.id AS product_id, max(update_ts) AS last_start
    FROM (SELECT object_id, update_ts, unnest(menu) AS item FROM staged)
    WHERE object_id IN (SELECT restaurant_key FROM known_restaurants)
        AND item.name IS NOT NULL AND round(item.price, 2) BETWEEN 0 AND 999000000.99
    GROUP BY 1
),
offered AS (
    SELECT
        after_run, object_id AS order_id, order_user.id AS user_key, restaurant_key, payee_name, final_status,
        date_trunc('second', order_date) AS order_ts,
        EXISTS (FROM known_users AS known WHERE known.after_run = held.after_run AND known.user_key = order_user.id)
            AS has_user
    FROM held JOIN known_restaurants ON restaurant.id = restaurant_key AND since_run <= after_run
    WHERE final_status IS NOT NULL AND year(order_date) BETWEEN 2022 AND 2499
),
loaded AS (
    SELECT * FROM offered
    QUALIFY has_user OR user_key = lag(if(has_user, user_key, NULL)) OVER (PARTITION BY order_id ORDER BY after_run)
),
totals AS (
    SELECT
        restaurant_key, payee_name, count(*) AS orders_count, sum(total_sum) AS sales,
        round(sales * 0.25, 2) AS fee, round(sales * 0.75 - sum(bonus_payment), 2) AS payout,
        greatest(sales, sum(bonus_payment), sum(bonus_grant)) AS largest
    FROM (SELECT * FROM loaded QUALIFY after_run = max(after_run) OVER (PARTITION BY order_id))
    JOIN sound_lines USING (order_id)
    JOIN known_products USING (product_id)
    WHERE final_status = 'CLOSED' AND order_date < greatest(last_start, TIMESTAMP '2099-12-31')
        AND order_ts > TIMESTAMP '2022-01-01' AND order_ts <= TIMESTAMP '2024-02-10 08:30:00'
    GROUP BY 1, 2
)
SELECT * FROM run_month_end WHERE payee_type = 'courier'
UNION ALL
SELECT 'restaurant', * EXCLUDE (largest) FROM totals
WHERE length(payee_name) <= 255 AND payout >= 0 AND largest <= 999999999999.99
