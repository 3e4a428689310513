SELECT object_id AS order_key, CAST(step_no AS INTEGER) AS step_no, step.status, step.ts AS status_ts, final_status
FROM (SELECT *, generate_subscripts(statuses, 1) AS step_no, unnest(statuses) AS step FROM first_orders)
