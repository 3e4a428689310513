SELECT unnest(raw), reasons FROM screened_deliveries WHERE reasons <> ''
