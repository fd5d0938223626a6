SELECT business_id, count(*) AS reviews, count(*) FILTER (stars BETWEEN 1 AND 5) AS rated,
    avg(stars) FILTER (stars BETWEEN 1 AND 5) AS avg_stars
FROM (
    SELECT * FROM incoming_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC, line_id DESC) = 1)
GROUP BY business_id
