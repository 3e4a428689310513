WITH cursors AS (
    SELECT job, coalesce(max(TRY_CAST(workflow_key AS TIMESTAMP)), TIMESTAMP '2022-01-01') AS cursor_before
    FROM (SELECT unnest(['ordersystem_orders', 'ordersystem_restaurants', 'ordersystem_users', 'delivery']) AS job)
    LEFT JOIN etl_settings
        ON workflow_settings = job
        AND regexp_full_match(workflow_key, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
    GROUP BY job
),
times (job, ts) AS (
    SELECT 'ordersystem_orders', update_ts FROM order_docs
    UNION ALL
    SELECT 'ordersystem_restaurants', update_ts FROM restaurant_docs
    UNION ALL
    SELECT 'ordersystem_users', update_ts FROM user_lines WHERE object_id IS NOT NULL
    UNION ALL
    SELECT 'delivery', order_ts FROM typed_deliveries
)
SELECT
    job, cursor_before, count(*) FILTER (ts > cursor_before) AS rows_new,
    greatest(max(ts), cursor_before) AS cursor_after
FROM cursors
LEFT JOIN times USING (job)
GROUP BY job, cursor_before
