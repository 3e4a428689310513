WITH candidates AS (
    SELECT object_id, update_ts, final_status, bonus_payment, fetched_at < TIMESTAMP '2024-01-01' AS first_run
    FROM order_docs
    WHERE update_ts > TIMESTAMP '2022-01-01'
    QUALIFY row_number() OVER (PARTITION BY object_id, first_run ORDER BY update_ts DESC, fetched_at DESC) = 1
)
SELECT
    object_id, update_ts, final_status, bonus_payment,
    max(final_status) FILTER (first_run) OVER both_runs AS status_before,
    CASE WHEN first_run THEN 'kept' WHEN count(*) OVER both_runs = 2 THEN 'updated' ELSE 'inserted' END AS outcome
FROM candidates
WINDOW both_runs AS (PARTITION BY object_id)
QUALIFY row_number() OVER (both_runs ORDER BY update_ts DESC, first_run DESC) = 1
