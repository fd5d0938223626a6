WITH contenders AS (
    SELECT state, lower(trim(city, ' ')) AS city, business_id, name, count(rating) AS rated, avg(rating) AS avg_stars
    FROM businesses JOIN reviews USING (business_id)
    WHERE is_open = 1
    GROUP BY ALL
    HAVING rated >= 5
)
SELECT state, city,
    (row_number() OVER (PARTITION BY state, city ORDER BY avg_stars DESC, rated DESC, business_id))::INT AS position,
    business_id, name, rated, avg_stars
FROM contenders
QUALIFY position <= 10
