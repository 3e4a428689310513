SELECT id AS source_id, order_user_id FROM bonus_users WHERE id > -1 AND order_user_id IS NOT NULL
