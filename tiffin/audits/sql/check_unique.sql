SELECT
    'order_docs.object_id' AS key_name, object_id AS key_value, count(*) AS row_count,
    count(DISTINCT content) AS variant_count
FROM (SELECT * EXCLUDE (fetched_at) FROM order_docs) AS content
GROUP BY object_id
HAVING count(object_id) > 1
UNION ALL
SELECT 'restaurant_docs.object_id', object_id, count(*), count(DISTINCT content)
FROM (SELECT * EXCLUDE (fetched_at) FROM restaurant_docs) AS content
GROUP BY object_id
HAVING count(object_id) > 1
UNION ALL
SELECT 'delivery_feed.order_id', order_id, count(*), count(DISTINCT content)
FROM (SELECT * EXCLUDE (fetched_at) FROM delivery_feed) AS content
GROUP BY order_id
HAVING count(order_id) > 1
UNION ALL
SELECT 'courier_feed.courier_id', courier_id, count(*), count(DISTINCT content)
FROM (SELECT * EXCLUDE (fetched_at) FROM courier_feed) AS content
GROUP BY courier_id
HAVING count(courier_id) > 1
UNION ALL
SELECT 'stg_users.login', login, count(*), count(*) FROM first_users GROUP BY login HAVING count(login) > 1
