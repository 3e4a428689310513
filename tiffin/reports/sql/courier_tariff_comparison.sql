WITH rated AS (
    SELECT *, sum(rate) OVER courier_month AS points, count(*) OVER courier_month AS deliveries
    FROM delivery_earnings
    WINDOW courier_month AS (PARTITION BY courier_id, month_start)
)
SELECT
    courier_id, month_start, deliveries,
    CAST(CAST(sign(points) * ((200 * abs(points) + deliveries) // (2 * deliveries)) AS BIGINT) * 0.01
        AS DECIMAL(14, 2)) AS rate_avg,
    round(sum(earned), 2) AS pay_current,
    round(sum(CASE WHEN rate < 4 AND order_sum = 2000 THEN 100 ELSE earned END), 2) AS pay_inclusive,
    round(
        sum(
            CASE
                WHEN order_sum IS NULL THEN 200
                WHEN 10 * points < 40 * deliveries THEN greatest(order_sum * 0.05, 100)
                WHEN 10 * points < 45 * deliveries THEN greatest(order_sum * 0.07, 150)
                WHEN 10 * points < 49 * deliveries THEN greatest(order_sum * 0.08, 175)
                ELSE greatest(order_sum * 0.10, 200)
            END
        ),
        2
    ) AS pay_by_mean
FROM rated
GROUP BY courier_id, month_start, deliveries, points
