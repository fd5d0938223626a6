SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS landing_day, count(*) AS reviews, count(*) - count(lag) AS undated,
    count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 86400) AS late,
    list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag_s,
    list(lag ORDER BY lag NULLS LAST)[(count(lag) * 95 + 99) // 100] AS p95_lag_s,
    max(lag) AS max_lag_s
FROM (SELECT landed_at, (floor(epoch(landed_at)) - epoch(written_at))::BIGINT AS lag FROM dated_incoming_reviews)
GROUP BY landing_day
