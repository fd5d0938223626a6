WITH repaired AS (
    SELECT message_id, s.key, s.position, m.key AS spelling, m.value
    FROM (SELECT DISTINCT message_id FROM judged_messages WHERE error_kind = 'missing_key')
    JOIN spec s ON s.feed = 'covid'
    LEFT JOIN judged_messages_members m ON m.id = message_id
        AND translate(m.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_', 'abcdefghijklmnopqrstuvwxyz ')
            = replace(lower(s.key), '_', ' ')
    QUALIFY row_number() OVER (PARTITION BY message_id, s.key ORDER BY m.key != s.key, m.key) = 1
),
outcomes AS (
    SELECT message_id, count(spelling) = 9 AS recovered,
        arg_min(key, position) FILTER (spelling IS NULL) AS still_missing,
        if(count(spelling) = 9, list(value ORDER BY position), NULL) AS fields
    FROM repaired
    GROUP BY message_id
)
SELECT message_id, recovered, still_missing, fields[1] AS business_id, fields[2] AS highlights,
    fields[3] AS delivery_or_takeout, fields[4] AS Grubhub_enabled, fields[5] AS Call_To_Action_enabled,
    fields[6] AS Request_a_Quote_Enabled, fields[7] AS Covid_Banner, fields[8] AS Temporary_Closed_Until,
    fields[9] AS Virtual_Services_Offered
FROM outcomes
