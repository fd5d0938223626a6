WITH days AS (
    SELECT business_id, written_day AS review_day, count(*) AS reviews, count(DISTINCT user_id) AS users,
        avg(rating) AS avg_stars
    FROM reviews
    WHERE written_day IS NOT NULL
    GROUP BY ALL
)
SELECT business_id, review_day, reviews,
    (SELECT coalesce(sum(p.reviews), 0)::BIGINT FROM days p
     WHERE p.business_id = d.business_id AND d.review_day - p.review_day BETWEEN 1 AND 30) AS prior_reviews,
    users, avg_stars
FROM days d
WHERE reviews >= 5 AND 6 * reviews >= prior_reviews
