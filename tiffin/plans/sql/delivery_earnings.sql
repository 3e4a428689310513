-- Staged deliveries with what each earns under the strict tariff. Staged ratings are integers.
SELECT
    *,
    CAST(date_trunc('month', delivery_ts) AS DATE) AS month_start,
    CASE
        WHEN order_sum IS NULL THEN 200
        WHEN rate < 4 AND order_sum = 2000 THEN 150
        WHEN rate < 4 THEN greatest(order_sum * 0.05, 100)
        WHEN rate = 4 THEN greatest(order_sum * 0.07, 150)
        ELSE greatest(order_sum * 0.10, 200)
    END AS earned
FROM ranked_deliveries
WHERE place = 1
