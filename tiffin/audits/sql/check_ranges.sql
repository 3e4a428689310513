WITH breaches (rule_name, row_key) AS (
    SELECT 'rank_percent', CAST(id AS VARCHAR) FROM bonus_ranks WHERE bonus_percent < 0
    UNION ALL
    SELECT 'product_price', object_id
    FROM (SELECT object_id, unnest(menu) AS item FROM restaurant_docs)
    WHERE round(item.price, 2) NOT BETWEEN 0 AND 999000000.99
    UNION ALL
    SELECT 'order_year', object_id FROM order_docs WHERE year(order_date) NOT BETWEEN 2022 AND 2499
    UNION ALL
    SELECT 'delivery_year', order_id FROM typed_deliveries WHERE year(delivery_ts) NOT BETWEEN 2022 AND 2499
    UNION ALL
    SELECT 'sale_amount', CAST(event_id AS VARCHAR)
    FROM flatten_product_payments
    WHERE least(quantity, price, total_sum, bonus_payment, bonus_grant) < 0
)
SELECT rule_name, row_key, count(*) AS violations FROM breaches GROUP BY ALL
