WITH closures AS (
    SELECT *, try_cast(Temporary_Closed_Until AS TIMESTAMP) AS until
    FROM incoming_messages
    WHERE strftime(until, '%Y-%m-%dT%H:%M:%S') = Temporary_Closed_Until AND year(until) BETWEEN 1 AND 9999
)
SELECT line_id, review_id, r.business_id, stars, written_at, message_id, until AT TIME ZONE 'UTC' AS closed_until
FROM dated_incoming_reviews r
JOIN closures c ON c.business_id = r.business_id AND published_at BETWEEN written_at - INTERVAL 48 HOUR AND written_at
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY published_at DESC, message_id DESC) = 1
