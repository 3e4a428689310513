WITH loads AS (
    SELECT object_id, CASE WHEN min(fetched_at) < TIMESTAMP '2024-01-01' THEN 1 ELSE 2 END AS load_no
    FROM order_docs
    GROUP BY object_id
)
SELECT object_id, row_number() OVER (ORDER BY load_no, object_id) AS id, load_no FROM loads
