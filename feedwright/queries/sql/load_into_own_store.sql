SELECT sink, business_id, if(sink = 'error', 'json', 'orc') AS file_format,
    count(*) AS stored_rows, sum(len(fields) - list_count(fields))::BIGINT AS null_values
FROM (
    SELECT 'review' AS sink, fields['business_id'] AS business_id, map_values(fields) AS fields
    FROM judged_reviews WHERE error IS NULL
    UNION ALL
    SELECT 'covid', fields['business_id'], map_values(fields) FROM judged_messages WHERE error IS NULL
    UNION ALL
    SELECT 'business', business_id, [
        name, address, city, state, postal_code, latitude::VARCHAR, longitude::VARCHAR, stars::VARCHAR,
        review_count::VARCHAR, is_open::VARCHAR, categories, if(has_hours, '', NULL)]
    FROM current_businesses
    UNION ALL
    SELECT 'error', NULL, [error]
    FROM (
        SELECT error FROM judged_reviews
        UNION ALL SELECT error FROM judged_businesses
        UNION ALL SELECT error FROM judged_messages)
    WHERE error IS NOT NULL)
GROUP BY sink, business_id
