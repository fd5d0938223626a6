WITH users AS (SELECT DISTINCT user_id FROM erasure_requests WHERE user_id != ''),
loaded AS (
    SELECT *, user_id IN (FROM users) AS erased
    FROM (
        SELECT user_id, business_id, stars FROM stored_reviews
        UNION ALL SELECT user_id, business_id, stars FROM incoming_reviews)
),
mentions AS (
    SELECT line_id, unnest(list_distinct(regexp_extract_all(line, '[A-Za-z0-9_-]+'))) AS user_id
    FROM judged_reviews
    WHERE error IS NOT NULL
)
SELECT 'reviews' AS table_name, user_id AS subject_id, count(business_id) AS removed, 0::BIGINT AS remaining,
    NULL::DOUBLE AS avg_stars
FROM users LEFT JOIN loaded USING (user_id) GROUP BY user_id
UNION ALL
SELECT 'quarantine', user_id, count(line_id), 0, NULL FROM users LEFT JOIN mentions USING (user_id) GROUP BY user_id
UNION ALL
SELECT 'ratings', business_id, count(*) FILTER (erased), count(*) FILTER (NOT erased),
    avg(stars) FILTER (NOT erased AND stars BETWEEN 1 AND 5)
FROM loaded GROUP BY business_id HAVING bool_or(erased)
