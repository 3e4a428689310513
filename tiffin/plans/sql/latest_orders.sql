-- The latest version of each order, with the total of its items.
SELECT
    *,
    CAST(
        coalesce(list_sum([CAST(item.price AS DECIMAL(24, 2)) * item.quantity FOR item IN order_items]), 0)
        AS DECIMAL(38, 2)
    ) AS items_total
FROM order_docs
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC NULLS LAST, fetched_at DESC) = 1
