SELECT
    order_key, count(*) AS line_count, count(DISTINCT event_id) AS event_count, sum(total_sum) AS total_sum,
    sum(bonus_payment) AS bonus_payment, sum(bonus_grant) AS bonus_grant
FROM fact_product_sales
GROUP BY order_key
