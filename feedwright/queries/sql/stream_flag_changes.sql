WITH reports AS (
    SELECT DISTINCT message_id, flag, business_id, published_at AS changed_at, lower(word) = 'true' AS switched_on
    FROM incoming_messages
    UNPIVOT (word FOR flag IN (delivery_or_takeout, Grubhub_enabled, Call_To_Action_enabled, Request_a_Quote_Enabled))
    WHERE business_id IS NOT NULL AND lower(word) IN ('true', 'false')
)
SELECT *, lag(message_id) OVER series AS previous_message_id
FROM reports
WINDOW series AS (PARTITION BY business_id, flag ORDER BY changed_at, message_id)
QUALIFY switched_on != lag(switched_on) OVER series
