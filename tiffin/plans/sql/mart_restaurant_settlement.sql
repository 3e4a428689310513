SELECT
    restaurant_key, restaurant_name, settlement_date, orders_count,
    CAST(COLUMNS('.*_(sum|fee)') AS DECIMAL(14, 2)) AS '\0'
FROM settlement_rows
WHERE length(restaurant_name) <= 255 AND list_min(amounts) >= 0 AND list_max(amounts) <= 999999999999.99
