SELECT first_line_id, lines, count(DISTINCT message_id) AS messages,
    CASE WHEN messages = 0 THEN 'lost' WHEN messages < lines THEN 'short' ELSE 'delivered' END AS status
FROM (SELECT line, min(line_id) AS first_line_id, count(*) AS lines FROM covid_lines GROUP BY line)
LEFT JOIN covid_messages ON regexp_replace(hex(payload), '0A$', '') = hex(line)
GROUP BY first_line_id, lines
