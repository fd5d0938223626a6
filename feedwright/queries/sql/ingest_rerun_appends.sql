WITH loaded AS (SELECT * EXCLUDE (line_id, file_path, landed_at) FROM incoming_reviews)
SELECT review_id, count(*) AS copies, count(DISTINCT stored) AS versions
FROM (FROM stored_reviews UNION ALL FROM loaded UNION ALL FROM loaded) stored
GROUP BY review_id
