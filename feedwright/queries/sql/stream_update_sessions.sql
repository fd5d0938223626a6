WITH pauses AS (
    SELECT *, published_at > lag(published_at) OVER series + INTERVAL 30 MINUTE AS follows_pause
    FROM (SELECT DISTINCT business_id, published_at, message_id FROM incoming_messages WHERE business_id IS NOT NULL)
    WINDOW series AS (PARTITION BY business_id ORDER BY published_at, message_id)
),
numbered AS (
    SELECT *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY business_id ORDER BY published_at, message_id) AS session
    FROM pauses
)
SELECT business_id, min(published_at) AS session_start, max(published_at) AS session_end, count(*) AS messages,
    last(message_id ORDER BY published_at, message_id) AS last_message_id
FROM numbered
GROUP BY business_id, session
