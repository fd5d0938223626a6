SELECT business_id, weekday, raw, valid, open_minute, close_minute FROM opening_days
