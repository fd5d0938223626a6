WITH entries AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (line_id, file_path, landed_at))) AS record
    FROM (SELECT * FROM incoming_businesses UNION ALL BY NAME SELECT * FROM businesses)
),
starts AS (
    SELECT * FROM entries
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY business_id ORDER BY landed_at NULLS FIRST, line_id)
)
SELECT business_id, (row_number() OVER history)::INT AS version, line_id AS source_line_id, landed_at AS valid_from,
    lead(landed_at) OVER history AS valid_to, valid_to IS NULL AS is_current,
    name, address, stars, review_count, is_open
FROM starts
WINDOW history AS (PARTITION BY business_id ORDER BY landed_at NULLS FIRST, line_id)
