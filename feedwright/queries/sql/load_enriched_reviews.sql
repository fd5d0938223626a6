SELECT r.line_id, review_id, user_id, r.business_id, r.stars,
    if(b.business_id IS NULL, 'none', if(b.line_id IS NULL, 'stored', 'incoming')) AS listing_source,
    name AS business_name, city, state, categories, is_open
FROM incoming_reviews r
LEFT JOIN current_businesses b ON b.business_id = r.business_id
