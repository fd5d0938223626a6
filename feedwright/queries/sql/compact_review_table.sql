SELECT *, count(*) AS copies
FROM (FROM stored_reviews UNION ALL SELECT * EXCLUDE (line_id, file_path, landed_at) FROM incoming_reviews)
GROUP BY ALL
