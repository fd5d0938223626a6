SELECT error, count(*) AS error_rows
FROM (
    SELECT error FROM judged_reviews
    UNION ALL SELECT error FROM judged_messages
    UNION ALL SELECT error FROM judged_businesses)
WHERE error IS NOT NULL
GROUP BY error
