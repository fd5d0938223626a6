SELECT *, NULL::VARCHAR AS client, NULL::BIGINT AS batch_no, false AS misfit FROM stored_reviews
UNION ALL
SELECT r.* EXCLUDE (line_id, file_path, landed_at), c.value,
    if(regexp_full_match(b.value, '-?(0|[1-9]\d*)'), try_cast(b.value AS BIGINT), NULL) AS batch_no,
    b.value IS NOT NULL AND batch_no IS NULL
FROM incoming_reviews r
LEFT JOIN judged_reviews_members c ON c.id = line_id AND c.key = 'client'
LEFT JOIN judged_reviews_members b ON b.id = line_id AND b.key = 'batch no.'
