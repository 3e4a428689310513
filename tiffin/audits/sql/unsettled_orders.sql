WITH closed AS (
    SELECT
        object_id AS order_key,
        latest.restaurant.id AS restaurant_key,
        CASE
            WHEN staged.object_id IS NULL THEN 'not_staged'
            WHEN staged.final_status IS DISTINCT FROM 'CLOSED' THEN 'stale_status'
            WHEN object_id NOT IN (SELECT loaded.order_key FROM dim_orders AS loaded) THEN 'not_loaded'
            WHEN object_id NOT IN (SELECT order_id FROM flatten_product_payments WHERE order_id IS NOT NULL)
                THEN 'no_event'
            WHEN object_id NOT IN (SELECT sold.order_key FROM fact_product_sales AS sold) THEN 'no_sales'
        END AS reason,
        items_total
    FROM latest_orders AS latest
    LEFT JOIN first_orders AS staged USING (object_id)
    WHERE latest.final_status = 'CLOSED'
)
SELECT * FROM closed WHERE reason IS NOT NULL
