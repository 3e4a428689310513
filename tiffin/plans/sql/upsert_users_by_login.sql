WITH candidates AS (
    SELECT login, object_id, name, update_ts, fetched_at < TIMESTAMP '2024-01-01' AS first_run
    FROM user_lines
    WHERE object_id IS NOT NULL AND name IS NOT NULL AND login IS NOT NULL AND update_ts > TIMESTAMP '2022-01-01'
    QUALIFY row_number() OVER (PARTITION BY login, first_run ORDER BY update_ts DESC, object_id DESC, name DESC) = 1
)
SELECT
    login AS user_login, object_id AS user_id, name AS user_name, update_ts,
    max(object_id) FILTER (first_run) OVER both_runs AS user_id_before,
    CASE WHEN first_run THEN 'kept' WHEN count(*) OVER both_runs = 2 THEN 'updated' ELSE 'inserted' END AS outcome
FROM candidates
WINDOW both_runs AS (PARTITION BY login)
QUALIFY row_number() OVER (both_runs ORDER BY update_ts DESC, first_run DESC) = 1
