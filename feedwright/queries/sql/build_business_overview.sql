WITH current_reviews AS (
    SELECT * FROM (SELECT * FROM dated_incoming_reviews UNION ALL BY NAME SELECT * FROM reviews)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC NULLS LAST, line_id DESC) = 1
),
figures AS (
    SELECT business_id, count(*) AS reviews, avg(stars) FILTER (stars BETWEEN 1 AND 5) AS avg_stars,
        max(written_at) AS last_review_at
    FROM current_reviews
    GROUP BY business_id
),
notices AS (
    SELECT * FROM incoming_messages
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY published_at DESC, message_id DESC) = 1
)
SELECT business_id, name, city, state, is_open, coalesce(figures.reviews, 0) AS reviews, avg_stars, last_review_at,
    delivery_or_takeout, Covid_Banner, published_at AS notice_at
FROM current_businesses
LEFT JOIN figures USING (business_id)
LEFT JOIN notices USING (business_id)
