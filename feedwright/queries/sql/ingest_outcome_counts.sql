SELECT source, coalesce(error_kind, 'accepted') AS outcome, count(*) AS records, sum(size)::BIGINT AS bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM (
    SELECT 'review_lines' AS source, error_kind, strlen(line) AS size FROM judged_reviews
    UNION ALL SELECT 'business_lines', error_kind, strlen(line) FROM judged_businesses
    UNION ALL SELECT 'covid_lines', error_kind, strlen(line) FROM judged_covid
    UNION ALL SELECT 'covid_messages', error_kind, coalesce(octet_length(payload), 0) FROM judged_messages)
GROUP BY source, error_kind
