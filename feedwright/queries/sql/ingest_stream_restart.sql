SELECT run,
    count(message_id) FILTER (error IS NULL) AS table_rows,
    count(error) AS error_rows,
    count(DISTINCT fields['business_id']) FILTER (error IS NULL) AS businesses
FROM (VALUES (1), (2), (3)) runs(run)
LEFT JOIN judged_messages ON run > 1 OR published_at < TIMESTAMPTZ '2020-08-15 00:00:00+00'
GROUP BY run
