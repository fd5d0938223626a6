SELECT business_id, b.stars AS listed_stars, review_count AS listed_reviews, count(review_id) AS loaded_reviews,
    avg(rating) AS loaded_stars, if(review_count >= 0, review_count - loaded_reviews, NULL) AS missing_reviews,
    if(b.stars BETWEEN 1 AND 5, abs(b.stars - loaded_stars) > 0.5, NULL) AS stars_disagree
FROM businesses b
LEFT JOIN reviews USING (business_id)
GROUP BY business_id, b.stars, review_count
