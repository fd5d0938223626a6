SELECT (published_at AT TIME ZONE 'UTC')::DATE AS publish_day, count(*) AS messages,
    count(*) FILTER (micros > 60e6) AS over_minute,
    count(*) FILTER (micros > 3600e6) AS over_hour,
    count(*) FILTER (micros > 86400e6) AS over_day,
    max(micros) // 1000 AS max_lateness_ms
FROM (
    SELECT published_at, epoch_us(max(published_at) OVER (ORDER BY message_id)) - epoch_us(published_at) AS micros
    FROM (SELECT DISTINCT message_id, published_at FROM covid_messages))
GROUP BY publish_day
