WITH RECURSIVE names AS (
    SELECT business_id, nullif(regexp_replace(lower(trim(name, ' ')), ' +', ' ', 'g'), '') AS plain FROM businesses
),
links AS (
    SELECT d.business_id, other
    FROM distances d
    JOIN names mine ON mine.business_id = d.business_id
    JOIN names theirs ON theirs.business_id = other AND theirs.plain = mine.plain
    WHERE metres <= 100
),
reachable AS (
    SELECT business_id, business_id AS other FROM businesses
    UNION
    SELECT r.business_id, l.other FROM reachable r JOIN links l ON l.business_id = r.other
)
SELECT business_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY business_id
