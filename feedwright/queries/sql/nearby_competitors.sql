WITH rivals AS (
    SELECT DISTINCT d.*
    FROM distances d
    JOIN business_categories mine ON mine.business_id = d.business_id
    JOIN business_categories theirs ON theirs.business_id = other AND theirs.category = mine.category
    WHERE metres <= 500 AND other != d.business_id
)
SELECT business_id, count(other) AS competitors, min(metres) AS nearest_m
FROM mapped
LEFT JOIN rivals USING (business_id)
GROUP BY business_id
