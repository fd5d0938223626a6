SELECT * EXCLUDE (message_id, published_at), message_id, published_at
FROM incoming_messages
WHERE business_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY published_at DESC, message_id DESC) = 1
