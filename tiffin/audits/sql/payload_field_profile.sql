WITH bodies AS (
    SELECT event_type, event_ts, CASE WHEN json_valid(event_value) THEN event_value END AS body FROM bonus_outbox
),
names AS (
    SELECT *, unnest(list_distinct(json_keys(body))) AS field_name FROM bodies WHERE json_type(body) = 'OBJECT'
),
fields AS (
    SELECT
        event_type, event_ts, field_name,
        lower(json_type(body, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))) AS kind
    FROM names
    UNION ALL
    SELECT event_type, event_ts, '', 'invalid' FROM bodies WHERE json_type(body) IS DISTINCT FROM 'OBJECT'
)
SELECT
    event_type, field_name,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END
        AS json_kind,
    count(*) AS event_count, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM fields
GROUP BY ALL
