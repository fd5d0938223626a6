WITH edges AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS users
    FROM (SELECT DISTINCT business_id, user_id FROM stored_reviews)
)
SELECT a.business_id,
    (row_number() OVER (PARTITION BY a.business_id ORDER BY count(*) DESC, b.business_id))::INT AS position,
    b.business_id AS other_business_id, count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM edges a
JOIN edges b ON b.user_id = a.user_id AND b.business_id != a.business_id
GROUP BY a.business_id, b.business_id, a.users, b.users
QUALIFY position <= 5
