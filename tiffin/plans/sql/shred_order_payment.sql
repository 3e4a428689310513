SELECT
    object_id AS order_key,
    coalesce(list_sum([CAST(item.price AS DECIMAL(24, 2)) * item.quantity FOR item IN order_items]), 0)
        AS items_total,
    bonus_payment,
    items_total - coalesce(bonus_payment, 0) AS cash_due
FROM first_orders
