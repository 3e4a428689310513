-- Every feed row with its times and numbers read, null where unreadable, and the raw row beside them.
WITH readable AS (
    SELECT
        order_id, delivery_id, courier_id, address, fetched_at, feed AS raw,
        CASE WHEN regexp_full_match(COLUMNS('.*_ts'), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            AND NOT starts_with(COLUMNS('.*_ts'), '0000') THEN COLUMNS('.*_ts') END AS '\0',
        CASE WHEN regexp_full_match(rate, ' *[+-]?\d+ *') THEN trim(rate) END AS rate,
        CASE WHEN regexp_full_match(COLUMNS('.*_sum'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN trim(COLUMNS('.*_sum')) END AS '\0'
    FROM delivery_feed AS feed
)
SELECT * REPLACE (
    TRY_CAST(order_ts AS TIMESTAMP) AS order_ts,
    TRY_CAST(delivery_ts AS TIMESTAMP) AS delivery_ts,
    TRY_CAST(rate AS INTEGER) AS rate,
    TRY_CAST(TRY_CAST(order_sum AS DECIMAL(38, 6)) AS DECIMAL(14, 6)) AS order_sum,
    TRY_CAST(TRY_CAST(tip_sum AS DECIMAL(38, 6)) AS DECIMAL(14, 6)) AS tip_sum
)
FROM readable
