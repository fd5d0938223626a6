SELECT business_id, (row_number() OVER (PARTITION BY business_id ORDER BY useful DESC, review_id))::INT AS position,
    review_id, user_id, stars, useful, text
FROM reviews
WHERE useful >= 1
QUALIFY position <= 3
