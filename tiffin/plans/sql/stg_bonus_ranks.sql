SELECT *
FROM bonus_ranks
WHERE id > -1 AND length(rank_name) <= 2048 AND bonus_percent >= 0 AND min_payment_threshold IS NOT NULL
