WITH notices AS (
    SELECT *, (published_at AT TIME ZONE 'UTC')::DATE AS day,
        CASE WHEN strftime(try_cast(Temporary_Closed_Until AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = Temporary_Closed_Until
            AND length(Temporary_Closed_Until) = 19 THEN try_cast(Temporary_Closed_Until AS TIMESTAMP) END AS closed_until
    FROM incoming_messages
    WHERE business_id IS NOT NULL
),
daily AS (
    SELECT report_day, business_id, coalesce(closed_until > report_day + INTERVAL 1 DAY, false) AS is_closed
    FROM (SELECT DISTINCT day AS report_day FROM notices)
    JOIN notices ON day <= report_day
    QUALIFY row_number() OVER (PARTITION BY report_day, business_id ORDER BY published_at DESC, message_id DESC) = 1
)
SELECT report_day, state, count(*) AS businesses, count(*) FILTER (is_closed) AS closed,
    count(*) FILTER (is_closed AND NOT was_closed) AS newly_closed,
    count(*) FILTER (was_closed AND NOT is_closed) AS reopened
FROM (SELECT *, lag(is_closed, 1, false) OVER (PARTITION BY business_id ORDER BY report_day) AS was_closed FROM daily)
LEFT JOIN businesses USING (business_id)
GROUP BY report_day, state
