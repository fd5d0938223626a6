WITH asked AS (
    SELECT request_id,
        replace(regexp_escape(input_path), '\*', '[^/]*') AS pattern,
        coalesce(target_table, 'test.business') AS target,
        coalesce(error_table, 'test.error') AS errors,
        CASE WHEN contains(target, 'review') != contains(target, 'business')
            THEN if(contains(target, 'review'), 'review', 'business') END AS record_type
    FROM load_requests
),
judged AS (
    SELECT 'review' AS judged_as, file_path, error FROM all_as_reviews
    UNION ALL SELECT 'business', file_path, error FROM all_as_businesses
)
SELECT request_id, target AS target_table, errors AS error_table, record_type,
    CASE WHEN record_type IS NULL THEN 'refused' WHEN count(file_path) = 0 THEN 'no_input' ELSE 'loaded' END AS status,
    count(DISTINCT file_path) AS files,
    count(file_path) - count(error) AS rows_added,
    count(error) AS errors_added
FROM asked
LEFT JOIN judged ON judged_as = record_type AND regexp_full_match(file_path, pattern)
GROUP BY request_id, target, errors, record_type
