SELECT * EXCLUDE (fetched_at, place) FROM ranked_deliveries WHERE place = 1
