SELECT line_id,
    CASE WHEN root_type = 'OBJECT'
        THEN (SELECT count(*)::INT FROM judged_reviews_members WHERE id = line_id) END AS distinct_keys,
    if(root_type = 'OBJECT', NULL, error) AS error
FROM judged_reviews
