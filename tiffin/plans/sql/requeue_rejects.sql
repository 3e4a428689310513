WITH changes AS (
    SELECT order_id AS old_order, delivery_id AS old_delivery, map(list(field_name), list(new_value)) AS changed
    FROM (
        SELECT * FROM delivery_corrections WHERE field_name IS NOT NULL
        QUALIFY id = max(id) OVER (PARTITION BY order_id, delivery_id, field_name)
    )
    GROUP BY ALL
),
corrected AS (
    SELECT
        fetched_at,
        if(map_contains(changed, 'order_id'), changed['order_id'], order_id) AS order_id,
        if(map_contains(changed, 'order_ts'), changed['order_ts'], order_ts) AS order_ts,
        if(map_contains(changed, 'delivery_id'), changed['delivery_id'], delivery_id) AS delivery_id,
        if(map_contains(changed, 'courier_id'), changed['courier_id'], courier_id) AS courier_id,
        if(map_contains(changed, 'address'), changed['address'], address) AS address,
        if(map_contains(changed, 'delivery_ts'), changed['delivery_ts'], delivery_ts) AS delivery_ts,
        if(map_contains(changed, 'rate'), changed['rate'], rate) AS rate,
        if(map_contains(changed, 'order_sum'), changed['order_sum'], order_sum) AS order_sum,
        if(map_contains(changed, 'tip_sum'), changed['tip_sum'], tip_sum) AS tip_sum
    FROM (SELECT raw.* FROM screened_deliveries WHERE reasons <> '')
    LEFT JOIN changes ON order_id IS NOT DISTINCT FROM old_order AND delivery_id IS NOT DISTINCT FROM old_delivery
),
retyped AS (
    SELECT
        order_id, delivery_id, courier_id, address, fetched_at, corrected AS raw,
        CASE WHEN regexp_full_match(COLUMNS('.*_ts'), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            AND NOT starts_with(COLUMNS('.*_ts'), '0000') THEN TRY_CAST(COLUMNS('.*_ts') AS TIMESTAMP) END AS '\0',
        CASE WHEN regexp_full_match(rate, ' *[+-]?\d+ *') THEN TRY_CAST(trim(rate) AS INTEGER) END AS whole_rate,
        CASE WHEN regexp_full_match(COLUMNS('.*_sum|^rate'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(TRY_CAST(trim(COLUMNS('.*_sum|^rate')) AS DECIMAL(38, 6)) AS DECIMAL(14, 6)) END AS '\0'
    FROM corrected
),
judged AS (
    SELECT * REPLACE (coalesce(whole_rate, CAST(round(rate) AS INTEGER)) AS rate), CASE
        WHEN order_id || delivery_id || courier_id || address IS NULL OR order_ts IS NULL OR delivery_ts IS NULL
            OR (order_sum IS NULL) <> (raw.order_sum IS NULL) OR (tip_sum IS NULL) <> (raw.tip_sum IS NULL) THEN NULL
        WHEN whole_rate IS NOT NULL THEN 2
        WHEN retyped.rate BETWEEN 1 AND 5 THEN 3
    END AS run_no
    FROM retyped
),
fated AS (
    SELECT *, CASE
        WHEN run_no IS NULL THEN 'rejected'
        WHEN order_ts <= TIMESTAMP '2022-01-01' THEN 'old'
        WHEN order_id NOT IN (SELECT order_id FROM stg_deliveries) AND 1 = row_number() OVER (
            PARTITION BY order_id, order_ts > TIMESTAMP '2022-01-01'
            ORDER BY run_no, fetched_at, order_ts, delivery_id, courier_id, address, delivery_ts, rate, order_sum, tip_sum
        ) THEN 'loaded'
        ELSE 'repeated'
    END AS outcome
    FROM judged
)
SELECT
    order_id, fetched_at, outcome, run_no,
    if(outcome = 'loaded', COLUMNS('^(courier_id|delivery_ts|rate|order_sum|tip_sum)$'), NULL) AS '\0'
FROM fated
