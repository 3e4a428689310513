SELECT
    CAST(event_ts AS DATE) AS event_date, event_type, count(*) AS event_count, min(id) AS min_id,
    max(id) AS max_id, CAST(sum(length(event_value)) AS BIGINT) AS body_chars
FROM stg_bonus_events
GROUP BY 1, 2
