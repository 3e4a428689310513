SELECT
    restaurant_key, CAST(settled_at AS DATE) AS settlement_date,
    count(*) FILTER (event_ts > settled_at) AS late_lines,
    round(coalesce(sum(total_sum * 0.75 - bonus_payment) FILTER (event_ts <= settled_at), 0), 2) AS reward_settled,
    round(sum(total_sum * 0.75 - bonus_payment), 2) AS reward_restated,
    reward_restated - reward_settled AS adjustment
FROM closed_sales
JOIN bonus_outbox ON id = event_id
GROUP BY 1, 2
HAVING late_lines > 0
