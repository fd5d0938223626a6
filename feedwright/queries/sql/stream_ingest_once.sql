SELECT DISTINCT * FROM incoming_messages
