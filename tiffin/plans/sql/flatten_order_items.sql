SELECT
    object_id AS order_key, CAST(line_no AS INTEGER) AS line_no, item.id AS product_id, item.name AS product_name,
    item.price, item.quantity, CAST(item.price AS DECIMAL(38, 2)) * item.quantity AS line_total
FROM (SELECT object_id, generate_subscripts(order_items, 1) AS line_no, unnest(order_items) AS item FROM first_orders)
