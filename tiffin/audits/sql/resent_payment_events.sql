WITH transactions AS (
    SELECT
        event_id, order_id, count(*) AS line_count, coalesce(sum(total_sum), 0) AS total_sum,
        list((product_id, quantity, price, bonus_payment, bonus_grant) ORDER BY line_no) AS lines
    FROM flatten_product_payments
    WHERE order_id IS NOT NULL
    GROUP BY event_id, order_id
)
SELECT
    event_id, order_id, first(event_id) OVER by_id AS first_event_id, line_count, total_sum,
    lines IS NOT DISTINCT FROM first(lines) OVER by_id AS same_lines
FROM transactions
WINDOW by_id AS (PARTITION BY order_id ORDER BY event_id)
QUALIFY event_id > first_event_id
