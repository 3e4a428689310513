SELECT * FROM sound_deliveries WHERE courier_key IN (SELECT courier_id FROM dim_couriers)
