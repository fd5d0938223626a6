WITH stored AS (SELECT DISTINCT * FROM stored_reviews),
newest AS (
    SELECT * EXCLUDE (line_id, file_path, landed_at) FROM incoming_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC, line_id DESC) = 1
),
changed AS (FROM newest EXCEPT FROM stored)
SELECT *, if(review_id IN (SELECT review_id FROM stored), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (review_id)
