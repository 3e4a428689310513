-- The payment lines that break no rule of the sales fact.
SELECT *
FROM flatten_product_payments
WHERE order_date IS NOT NULL
    AND quantity >= 0 AND price >= 0 AND total_sum >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0
