SELECT * EXCLUDE (message_id, published_at) FROM incoming_messages
