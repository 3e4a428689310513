-- The listing of each courier that staging keeps.
SELECT *
FROM courier_feed
WHERE courier_id IS NOT NULL AND courier_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY fetched_at, courier_name) = 1
