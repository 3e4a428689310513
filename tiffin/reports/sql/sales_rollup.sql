WITH dated AS (
    SELECT *, CAST(date_trunc('month', order_ts) AS DATE) AS month_start, CAST(order_ts AS DATE) AS sale_date
    FROM closed_sales
)
SELECT
    CASE grouping(restaurant_key, month_start, sale_date)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'restaurant' ELSE 'all'
    END AS grain,
    restaurant_key, month_start, sale_date, count(*) AS line_count, count(DISTINCT order_key) AS order_count,
    count(DISTINCT user_key) AS user_count, sum(total_sum) AS total_sum, sum(bonus_payment) AS bonus_payment,
    sum(bonus_grant) AS bonus_grant
FROM dated
GROUP BY ROLLUP (restaurant_key, month_start, sale_date)
HAVING count(*) > 0
