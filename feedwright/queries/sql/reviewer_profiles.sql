WITH homes AS (
    SELECT user_id, state AS home_state
    FROM reviews JOIN businesses USING (business_id)
    WHERE state IS NOT NULL
    GROUP BY user_id, state
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, state) = 1
)
SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses, avg(rating) AS avg_stars,
    coalesce(sum(useful) FILTER (useful > 0), 0)::BIGINT AS useful_votes,
    min(written_at) AS first_review_at, max(written_at) AS last_review_at, home_state
FROM reviews
LEFT JOIN homes USING (user_id)
GROUP BY user_id, home_state
