SELECT feed, line_id, record_id, key AS extra_key, value AS extra_value
FROM (
    SELECT 'review' AS feed, line_id, review_id AS record_id, key, value
    FROM incoming_reviews JOIN judged_reviews_members ON id = line_id
    UNION ALL
    SELECT 'business', line_id, business_id, key, value
    FROM incoming_businesses JOIN judged_businesses_members ON id = line_id)
ANTI JOIN spec USING (feed, key)
