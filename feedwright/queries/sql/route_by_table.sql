SELECT target_table, feed, count(*) - count(error) AS accepted, count(error) AS rejected
FROM (
    SELECT 'test.review' AS target_table, feed, error FROM all_as_reviews
    UNION ALL SELECT 'test.business', feed, error FROM all_as_businesses)
WHERE feed != 'covid'
GROUP BY ALL
