WITH RECURSIVE held AS (
    SELECT DISTINCT object_id AS user_id, login FROM user_lines WHERE object_id IS NOT NULL AND update_ts IS NOT NULL
),
reached (user_id, origin) AS (
    SELECT user_id, user_id FROM held
    UNION
    SELECT theirs.user_id, origin
    FROM reached
    JOIN held AS mine USING (user_id)
    JOIN held AS theirs USING (login)
),
members AS (
    SELECT user_id, min(origin) AS cluster_id FROM reached GROUP BY user_id
),
clusters AS (
    SELECT cluster_id, count(DISTINCT user_id) AS cluster_size, count(DISTINCT login) AS login_count
    FROM members
    JOIN held USING (user_id)
    GROUP BY cluster_id
)
SELECT * FROM members JOIN clusters USING (cluster_id)
