SELECT message_id, try(decode(payload)) AS payload_text,
    if(payload IS NOT NULL AND payload_text IS NULL, 'invalid UTF-8', NULL) AS error
FROM covid_messages
