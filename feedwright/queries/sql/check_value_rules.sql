WITH verdicts AS (
    SELECT 'review' AS feed, line_id, unnest([
        {rule: 'stars', holds: stars BETWEEN 1 AND 5},
        {rule: 'date', holds: if(date IS NULL, NULL, written_at IS NOT NULL)},
        {rule: 'votes', holds: least(useful, funny, cool) >= 0}
    ], recursive := true)
    FROM dated_incoming_reviews
    UNION ALL
    SELECT 'business', line_id, unnest([
        {rule: 'stars', holds: stars BETWEEN 1 AND 5},
        {rule: 'review_count', holds: review_count >= 0},
        {rule: 'is_open', holds: is_open IN (0, 1)},
        {rule: 'coordinates', holds: least(abs(latitude) <= 90, abs(longitude) <= 180)},
        {rule: 'hours', holds: list_min([
            regexp_full_match(day, '([01]?\d|2[0-3]):[0-5]?\d-([01]?\d|2[0-3]):[0-5]?\d')
            FOR day IN [
                hours_monday, hours_tuesday, hours_wednesday, hours_thursday, hours_friday, hours_saturday, hours_sunday
            ]
        ])}
    ], recursive := true)
    FROM incoming_businesses
)
SELECT feed, rule, count(holds) AS checked, count(*) FILTER (NOT holds) AS violations,
    min(line_id) FILTER (NOT holds) AS first_line_id
FROM (
    SELECT 'review' AS feed, unnest(['stars', 'date', 'votes']) AS rule
    UNION ALL SELECT 'business', unnest(['stars', 'review_count', 'is_open', 'coordinates', 'hours']))
LEFT JOIN verdicts USING (feed, rule)
GROUP BY ALL
