SELECT feed, line_id, file_path, row_number() OVER (PARTITION BY feed, file_path ORDER BY line_id) AS line_no,
    error_kind, error, line AS raw
FROM (SELECT 'review' AS feed, * FROM judged_reviews UNION ALL SELECT 'business', * FROM judged_businesses)
QUALIFY error IS NOT NULL
