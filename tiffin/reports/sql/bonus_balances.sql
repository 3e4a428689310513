WITH transactions AS (
    SELECT
        event_id, user_id, event_ts, coalesce(sum(bonus_grant), 0) AS granted,
        coalesce(sum(bonus_payment), 0) AS spent
    FROM flatten_product_payments
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *, sum(granted - spent) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS balance,
    spent > 0 AND spent > balance - granted + spent AS overdrawn
FROM transactions
