WITH asked AS (
    SELECT row_number() OVER (ORDER BY request_id) IN (2, 4) AS undone,
        replace(regexp_escape(input_path), '\*', '[^/]*') AS pattern,
        coalesce(target_table, 'test.business') AS target,
        coalesce(error_table, 'test.error') AS errors,
        CASE WHEN contains(target, 'review') != contains(target, 'business')
            THEN if(contains(target, 'review'), 'review', 'business') END AS record_type
    FROM load_requests
),
judged AS (
    SELECT 'review' AS judged_as, file_path, error, fields['review_id'] AS id FROM all_as_reviews
    UNION ALL SELECT 'business', file_path, error, fields['business_id'] FROM all_as_businesses
)
SELECT if(error IS NULL, target, errors) AS table_name, if(error IS NULL, id, NULL) AS record_id,
    count(*) AS rows_before, count(*) FILTER (NOT undone) AS rows_after
FROM asked
JOIN judged ON judged_as = record_type AND regexp_full_match(file_path, pattern)
GROUP BY table_name, record_id
