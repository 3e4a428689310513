-- Every exported user line with its id, time, name and login. Id or time is null if it is unreadable.
WITH parsed AS (
    SELECT doc, fetched_at, CASE WHEN json_valid(doc) THEN doc END AS body FROM user_export
),
lifted AS (
    SELECT *, json_extract_string(body, '$.update_ts."$date"') AS stamp FROM parsed
)
SELECT
    CASE WHEN json_type(body, '$._id."$oid"') = 'VARCHAR' THEN json_extract_string(body, '$._id."$oid"') END
        AS object_id,
    CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z')
        THEN TRY_CAST(rtrim(stamp, 'Z') AS TIMESTAMP) END AS update_ts,
    json_extract_string(body, '$.name') AS name,
    json_extract_string(body, '$.login') AS login,
    json_keys(body) AS fields,
    doc,
    fetched_at
FROM lifted
