WITH texts AS (
    SELECT DISTINCT message_id, regexp_replace(hex(payload), '0A$', '') AS text FROM covid_messages
),
uncancelled AS (
    SELECT message_id
    FROM texts
    LEFT JOIN (SELECT hex(encode(line)) AS text, count(*) AS lines FROM covid_lines GROUP BY ALL) USING (text)
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY message_id) > coalesce(lines, 0)
)
SELECT 'file' AS source, * EXCLUDE (line_id) FROM incoming_covid
UNION ALL
SELECT 'stream', * EXCLUDE (message_id, published_at)
FROM (SELECT DISTINCT * FROM incoming_messages)
SEMI JOIN uncancelled USING (message_id)
