WITH recent AS (
    SELECT
        courier_id, CAST(delivery_ts AS DATE) AS work_date, count(*) OVER last_days AS deliveries_30d,
        sum(rate) OVER last_days AS points
    FROM stg_deliveries
    WINDOW last_days AS (
        PARTITION BY courier_id ORDER BY CAST(delivery_ts AS DATE) RANGE INTERVAL 29 DAY PRECEDING
    )
)
SELECT
    courier_id, work_date, count(*) AS deliveries, deliveries_30d, points / deliveries_30d AS rate_30d,
    CASE
        WHEN 10 * points < 40 * deliveries_30d THEN 1
        WHEN 10 * points < 45 * deliveries_30d THEN 2
        WHEN 10 * points < 49 * deliveries_30d THEN 3
        ELSE 4
    END AS band
FROM recent
GROUP BY courier_id, work_date, deliveries_30d, points
