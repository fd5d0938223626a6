SELECT line_id, review_id, r.business_id, written_at, message_id, delivery_or_takeout, Temporary_Closed_Until
FROM dated_incoming_reviews r
LEFT JOIN incoming_messages m ON m.business_id = r.business_id AND published_at <= written_at
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY published_at DESC, message_id DESC) = 1
