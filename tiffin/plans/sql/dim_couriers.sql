SELECT courier_id, courier_name FROM first_couriers
