SELECT
    object_id,
    update_ts,
    coalesce(
        array_to_string(list_sort([name FOR name IN list_distinct(fields) IF name NOT IN ('_id', 'update_ts')]), ','),
        ''
    ) AS field_names
FROM first_users
