SELECT
    courier_id AS courier_key, month_start, count(*) AS late_deliveries, round(sum(earned), 2) AS earnings,
    round(sum(coalesce(tip_sum, 0)), 2) AS tips, round(sum(earned + coalesce(tip_sum, 0)) * 0.95, 2) AS amount_owed
FROM delivery_earnings AS delivery
JOIN first_couriers AS courier USING (courier_id)
WHERE year(delivery_ts) BETWEEN 2022 AND 2499
    AND greatest(delivery.fetched_at, courier.fetched_at) > month_start + INTERVAL '1 month 9 days 08:30:00'
GROUP BY 1, 2
