WITH sightings (feed, record_key, ts, fetched_at) AS (
    SELECT 'order_docs', object_id, update_ts, fetched_at FROM order_docs
    UNION ALL
    SELECT 'restaurant_docs', object_id, update_ts, fetched_at FROM restaurant_docs
    UNION ALL
    SELECT 'delivery_feed', order_id, order_ts, fetched_at FROM typed_deliveries
),
records AS (
    SELECT
        feed, ts,
        max(ts) OVER (
            PARTITION BY feed ORDER BY min(fetched_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
        ) AS newest_before
    FROM sightings
    WHERE record_key IS NOT NULL AND ts IS NOT NULL
    GROUP BY feed, record_key, ts
),
report_lines AS (
    SELECT feed, unnest([0, 1, 7, 30]) AS lookback_days
    FROM (SELECT unnest(['order_docs', 'restaurant_docs', 'delivery_feed']) AS feed)
)
SELECT
    feed, lookback_days, count(ts) AS record_count,
    count(*) FILTER (ts <= greatest(newest_before, TIMESTAMP '2022-01-01') - to_days(lookback_days)) AS lost_count
FROM report_lines
LEFT JOIN records USING (feed)
GROUP BY feed, lookback_days
