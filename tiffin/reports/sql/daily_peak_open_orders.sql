WITH changes AS (
    SELECT order_ts AS moment, 1 AS change FROM timed_deliveries
    UNION ALL
    SELECT delivery_ts, -1 FROM timed_deliveries
),
levels AS (
    SELECT *, CAST(sum(change) OVER (ORDER BY moment) AS BIGINT) AS open_orders FROM changes
)
SELECT
    CAST(moment AS DATE) AS order_date, count(*) AS orders_placed, max(open_orders) AS peak_open,
    first(moment ORDER BY open_orders DESC, moment) AS peak_ts
FROM levels
WHERE change = 1
GROUP BY 1
