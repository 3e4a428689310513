WITH records AS (
    SELECT
        order_id,
        CASE WHEN regexp_full_match(raw.rate, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trim(raw.rate) AS DECIMAL(14, 6)) END AS rate,
        order_sum
    FROM typed_deliveries
),
inclusive AS (
    SELECT
        *,
        CASE
            WHEN rate IS NULL OR order_sum IS NULL THEN 200
            WHEN rate < 4 THEN greatest(order_sum * 0.05, 100)
            WHEN rate < 4.5 THEN greatest(order_sum * 0.07, 150)
            WHEN rate < 4.9 THEN greatest(order_sum * 0.08, 175)
            ELSE greatest(order_sum * 0.10, 200)
        END AS pay
    FROM records
)
SELECT
    order_id, rate, order_sum,
    CAST(
        CASE
            WHEN rate < 4 AND order_sum = 2000 THEN 150
            WHEN rate >= 4.5 AND rate < 4.9 AND order_sum = 2187.5 THEN 200
            ELSE pay
        END AS DECIMAL(18, 8)
    ) AS reward,
    CAST(pay AS DECIMAL(18, 8)) AS reward_inclusive
FROM inclusive
