SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level, state, city,
    count(*) AS businesses, count(*) FILTER (reports) AS reporting, count(*) FILTER (delivers) AS delivering,
    delivering / nullif(reporting, 0) AS delivering_share
FROM (
    SELECT state, lower(trim(city, ' ')) AS city,
        business_id IN (SELECT business_id FROM stored_covid) AS reports,
        business_id IN (SELECT business_id FROM stored_covid WHERE lower(delivery_or_takeout) = 'true') AS delivers
    FROM businesses)
GROUP BY ROLLUP (state, city)
