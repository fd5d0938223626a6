SELECT state,
    dayname(DATE '2024-01-01' + (day + hour // 24)::INT) AS weekday, -- that date was a Monday
    (hour % 24)::INT AS hour_of_day,
    count(DISTINCT business_id) AS open_businesses
FROM opening_days
JOIN range(48) clock(hour) ON hour * 60 >= open_minute AND hour * 60 < close_minute
WHERE is_open = 1
GROUP BY 1, 2, 3
