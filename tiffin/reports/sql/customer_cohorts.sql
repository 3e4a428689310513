WITH placed AS (
    SELECT
        user_key, order_date,
        CAST(date_trunc('month', min(order_date) OVER (PARTITION BY user_key)) AS DATE) AS cohort_month
    FROM customer_orders
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT user_key) AS cohort_size FROM placed GROUP BY 1
)
SELECT
    cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
    count(DISTINCT user_key) AS customers, count(*) AS order_count, cohort_size, customers / cohort_size AS retention
FROM placed
JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, cohort_size
