-- Every typed feed row with the names of its faulty fields, empty if there are none.
SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN address IS NULL THEN 'address' END,
        CASE WHEN courier_id IS NULL THEN 'courier_id' END,
        CASE WHEN delivery_id IS NULL THEN 'delivery_id' END,
        CASE WHEN delivery_ts IS NULL THEN 'delivery_ts' END,
        CASE WHEN order_id IS NULL THEN 'order_id' END,
        CASE WHEN order_sum IS NULL AND raw.order_sum IS NOT NULL THEN 'order_sum' END,
        CASE WHEN order_ts IS NULL THEN 'order_ts' END,
        CASE WHEN rate IS NULL THEN 'rate' END,
        CASE WHEN tip_sum IS NULL AND raw.tip_sum IS NOT NULL THEN 'tip_sum' END
    ) AS reasons
FROM typed_deliveries
