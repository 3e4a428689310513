-- The sales lines that restaurants are paid for, with their order and the moment at which it is settled.
WITH dated AS (
    SELECT *, CAST(date_trunc('month', order_ts) AS TIMESTAMP) + INTERVAL '9 days 08:30:00' AS this_month
    FROM fact_product_sales
    JOIN dim_orders USING (order_key)
    WHERE order_status = 'CLOSED'
)
SELECT *, CASE WHEN order_ts <= this_month THEN this_month ELSE this_month + INTERVAL 1 MONTH END AS settled_at
FROM dated
