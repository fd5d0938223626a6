WITH grouped AS (
    SELECT business_id, state, CASE
        WHEN business_id IN (SELECT business_id FROM stored_covid WHERE lower(delivery_or_takeout) = 'true') THEN 'yes'
        WHEN business_id IN (SELECT business_id FROM stored_covid WHERE lower(delivery_or_takeout) = 'false') THEN 'no'
        ELSE 'unknown' END AS delivery
    FROM businesses
),
periods AS (
    SELECT business_id, rating, written_day BETWEEN '2019-03-15' AND '2019-07-31' AS is_before,
        written_day BETWEEN '2020-03-15' AND '2020-07-31' AS is_during
    FROM reviews
)
SELECT state, delivery, count(DISTINCT business_id) AS businesses,
    count(*) FILTER (is_before) AS reviews_before, count(*) FILTER (is_during) AS reviews_during,
    avg(rating) FILTER (is_before) AS stars_before, avg(rating) FILTER (is_during) AS stars_during,
    reviews_during / nullif(reviews_before, 0) AS volume_ratio
FROM grouped
LEFT JOIN periods USING (business_id)
GROUP BY state, delivery
