SELECT business_id, count(DISTINCT review_id) AS reviews, count(DISTINCT message_id) AS messages
FROM (
    SELECT business_id, review_id FROM stored_reviews
    UNION ALL BY NAME SELECT business_id, review_id FROM incoming_reviews
    UNION ALL BY NAME SELECT business_id, message_id FROM incoming_messages)
ANTI JOIN current_businesses USING (business_id)
WHERE business_id IS NOT NULL
GROUP BY business_id
