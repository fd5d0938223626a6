WITH RECURSIVE near AS (SELECT business_id, other FROM distances WHERE metres <= 150),
counts AS (SELECT business_id, count(*) AS neighbours FROM near GROUP BY business_id),
cores AS (SELECT business_id FROM counts WHERE neighbours >= 4),
reached AS (
    SELECT business_id, business_id AS origin FROM cores
    UNION
    SELECT other, origin FROM reached JOIN cores USING (business_id) JOIN near USING (business_id)
)
SELECT business_id, neighbours,
    CASE WHEN neighbours >= 4 THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'alone' END AS role,
    min(origin) AS district_id
FROM counts
LEFT JOIN reached USING (business_id)
GROUP BY business_id, neighbours
