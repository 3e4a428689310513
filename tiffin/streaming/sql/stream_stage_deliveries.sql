SELECT * EXCLUDE (place) FROM ranked_deliveries WHERE place = 1
