SELECT
    restaurant.id AS restaurant_key, CAST(date_trunc('month', delivery_ts) AS DATE) AS month_start,
    count(*) AS deliveries,
    list(minutes ORDER BY minutes)[(count(*) + 1) // 2] AS median_minutes,
    list(minutes ORDER BY minutes)[(9 * count(*) + 9) // 10] AS p90_minutes,
    count(*) FILTER (minutes > 60) AS over_hour, avg(rate) AS rate_avg
FROM timed_deliveries
LEFT JOIN latest_orders ON object_id = order_id
GROUP BY 1, 2
