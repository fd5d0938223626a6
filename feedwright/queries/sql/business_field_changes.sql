WITH sides AS (
    SELECT 'old' AS side, * EXCLUDE (has_hours) FROM businesses
    UNION ALL BY NAME
    SELECT 'new' AS side, * EXCLUDE (has_hours, line_id, file_path, landed_at) FROM current_businesses
),
cells AS (
    SELECT side, business_id, field, text
    FROM sides UNPIVOT INCLUDE NULLS (
        text FOR field IN (COLUMNS(* EXCLUDE (side, business_id, latitude, longitude, stars, review_count, is_open))))
    UNION ALL BY NAME
    SELECT side, business_id, field, number
    FROM sides UNPIVOT INCLUDE NULLS (number FOR field IN (latitude, longitude, stars, review_count, is_open))
)
SELECT business_id, if(field LIKE 'hours%', 'hours.' || upper(field[7]) || field[8:], field) AS field,
    o.text AS old_text, n.text AS new_text, o.number AS old_number, n.number AS new_number
FROM cells o JOIN cells n USING (business_id, field)
WHERE o.side = 'old' AND n.side = 'new' AND (o.text IS DISTINCT FROM n.text OR o.number IS DISTINCT FROM n.number)
