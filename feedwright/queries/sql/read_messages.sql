SELECT message_id, published_at, hex(payload) AS payload_hex FROM covid_messages
