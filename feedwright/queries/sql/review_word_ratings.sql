SELECT word, count(*) AS reviews, avg(rating) AS avg_stars, avg((rating <= 2)::INT) AS low_share
FROM (
    SELECT rating, unnest(list_distinct(regexp_extract_all(lower(text), '\p{L}+'))) AS word
    FROM reviews
    WHERE rating IS NOT NULL)
GROUP BY word
HAVING count(*) >= 5
