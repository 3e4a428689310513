SELECT
    courier_id, month_start, count(*) AS deliveries, round(sum(earned), 2) AS earnings,
    round(sum(coalesce(tip_sum, 0)), 2) AS tips, round(sum(earned + coalesce(tip_sum, 0)) * 0.95, 2) AS payout
FROM delivery_earnings
GROUP BY courier_id, month_start
