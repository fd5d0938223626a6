WITH months AS (
    SELECT business_id, date_trunc('month', written_day)::DATE AS month_start, count(*) AS reviews, sum(rating) AS stars
    FROM reviews
    WHERE rating IS NOT NULL AND written_day IS NOT NULL
    GROUP BY ALL
)
SELECT business_id, month_start, reviews, stars / reviews AS avg_stars,
    (sum(reviews) OVER (PARTITION BY business_id ORDER BY month_start))::BIGINT AS reviews_to_date,
    sum(stars) OVER last_year / sum(reviews) OVER last_year AS avg_stars_12m
FROM months
WINDOW last_year AS (PARTITION BY business_id ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
