WITH income AS (
    SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month_start, sum(total_sum) AS sold
    FROM closed_sales
    GROUP BY 1
),
costs AS (
    SELECT month_start, count(*) AS delivered, sum(earned) AS earned, sum(tip_sum) AS tipped
    FROM delivery_earnings
    SEMI JOIN fact_deliveries USING (order_id)
    GROUP BY 1
),
months AS (
    SELECT month_start, coalesce(COLUMNS(['sold', 'delivered', 'earned', 'tipped']), 0) AS '\0'
    FROM income
    FULL JOIN costs USING (month_start)
)
SELECT
    month_start, sold AS sales_total, round(sold * 0.25, 2) AS restaurant_fees, delivered AS deliveries,
    round(tipped, 2) AS tips, round((earned + tipped) * 0.95, 2) AS courier_payout,
    round(sold * 0.25 + tipped - (earned + tipped) * 0.95, 2) AS margin
FROM months
