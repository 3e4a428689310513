-- The latest orders that ended as closed and have a believable date and a user.
SELECT *, order_user.id AS user_key
FROM latest_orders
WHERE final_status = 'CLOSED' AND order_user.id IS NOT NULL AND year(order_date) BETWEEN 2022 AND 2499
