SELECT message_id, published_at, error_kind, error, hex(payload) AS payload_hex, try(decode(payload)) AS payload_text
FROM judged_messages
WHERE error IS NOT NULL
