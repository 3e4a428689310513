WITH gaps AS (
    SELECT *, delivery_ts - lag(delivery_ts) OVER (PARTITION BY courier_id ORDER BY delivery_ts) AS gap
    FROM stg_deliveries
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 2 HOUR) OVER (PARTITION BY courier_id ORDER BY delivery_ts) AS shift
    FROM gaps
)
SELECT
    courier_id, min(delivery_ts) AS shift_start, max(delivery_ts) AS shift_end, count(*) AS deliveries,
    count(DISTINCT delivery_id) AS trips, round(coalesce(sum(tip_sum), 0), 2) AS tips
FROM numbered
GROUP BY courier_id, shift
