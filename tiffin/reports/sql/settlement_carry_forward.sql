WITH RECURSIVE periods AS (
    SELECT
        restaurant_key, settlement_date, restaurant_reward_sum AS reward,
        row_number() OVER (PARTITION BY restaurant_key ORDER BY settlement_date) AS step
    FROM restaurant_settlement_backfill
),
debts AS (
    SELECT *, CAST(0 AS DECIMAL(38, 2)) AS debt_before FROM periods WHERE step = 1
    UNION ALL
    SELECT periods.*, greatest(debt_before - debts.reward, 0)
    FROM debts
    JOIN periods ON periods.restaurant_key = debts.restaurant_key AND periods.step = debts.step + 1
)
SELECT * EXCLUDE (step), greatest(reward - debt_before, 0) AS payout, greatest(debt_before - reward, 0) AS debt_after
FROM debts
