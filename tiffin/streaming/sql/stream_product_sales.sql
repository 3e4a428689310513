SELECT
    restaurant_key, count(*) AS line_count, sum(total_sum) AS total_sum, sum(bonus_payment) AS bonus_payment,
    round(sum(total_sum * 0.75 - bonus_payment), 2) AS reward_due, max(event_id) AS last_event_id
FROM closed_sales
GROUP BY restaurant_key
