WITH members AS (
    SELECT
        source_id AS member_id, order_user_id, coalesce(sum(total_sum), 0) - coalesce(sum(bonus_payment), 0) AS paid
    FROM stg_bonus_users
    LEFT JOIN flatten_product_payments ON user_id = order_user_id
    GROUP BY ALL
)
SELECT
    members.*, id AS rank_id, rank_name, bonus_percent,
    (SELECT min(min_payment_threshold) FROM stg_bonus_ranks WHERE min_payment_threshold > paid) AS next_threshold
FROM members
LEFT JOIN stg_bonus_ranks ON min_payment_threshold <= paid
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY min_payment_threshold DESC, id DESC) = 1
