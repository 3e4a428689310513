-- One typed line per element of each staged transaction's payment list.
WITH bodies AS (
    SELECT id, event_ts, CASE WHEN json_valid(event_value) THEN event_value END AS body
    FROM stg_bonus_events
    WHERE event_type = 'bonus_transaction'
),
headers AS (
    SELECT
        id AS event_id, event_ts, body ->> '$.user_id' AS user_id, body ->> '$.order_id' AS order_id,
        body ->> '$.order_date' AS order_date, json_extract(body, '$.product_payments[*]') AS payments
    FROM bodies
    WHERE json_type(body, '$.product_payments') = 'ARRAY'
),
elements AS (
    SELECT * EXCLUDE (payments), generate_subscripts(payments, 1) AS line_no, unnest(payments) AS payment
    FROM headers
),
unrounded AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(payment ->> '$.quantity', ' *[+-]?\d+ *')
            THEN TRY_CAST(trim(payment ->> '$.quantity') AS INTEGER) END AS quantity,
        [
            CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(trim(amount) AS DECIMAL(28, 12)) END
            FOR amount IN payment ->> ['$.price', '$.product_cost', '$.bonus_payment', '$.bonus_grant']
        ] AS amounts
    FROM elements
),
rounded AS (
    SELECT
        *,
        [
            CAST(round(TRY_CAST(round(amount, 6) AS DECIMAL(14, 6)), 2) AS DECIMAL(14, 2))
            FOR amount IN list_append(amounts, quantity * amounts[1])
        ] AS money
    FROM unrounded
)
SELECT
    event_id, CAST(line_no AS INTEGER) AS line_no, event_ts, user_id, order_id,
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        THEN TRY_CAST(order_date AS TIMESTAMP) END AS order_date,
    payment ->> '$.product_id' AS product_id, payment ->> '$.product_name' AS product_name, quantity,
    money[1] AS price, money[5] AS total_sum, money[2] AS product_cost, money[3] AS bonus_payment,
    money[4] AS bonus_grant
FROM rounded
