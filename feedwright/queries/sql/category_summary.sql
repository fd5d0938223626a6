SELECT category, count(DISTINCT business_id) AS businesses,
    count(DISTINCT business_id) FILTER (is_open = 1) AS open_businesses,
    count(review_id) AS reviews, avg(rating) AS avg_stars
FROM business_categories
JOIN businesses USING (business_id)
LEFT JOIN reviews USING (business_id)
GROUP BY category
