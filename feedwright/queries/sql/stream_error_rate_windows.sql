SELECT to_timestamp((floor(epoch(published_at) / 1800) - steps_back) * 1800) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, count(*) AS deliveries, count(error) AS rejected,
    sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes, count(error) / count(*) AS error_rate
FROM judged_messages, unnest([0, 1]) slides(steps_back)
GROUP BY window_start
