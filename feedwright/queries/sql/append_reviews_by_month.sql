SELECT coalesce(strftime(written_at AT TIME ZONE 'UTC', '%Y-%m'), 'unknown') AS review_month,
    count(*) FILTER (is_stored) AS rows_before, count(*) FILTER (NOT is_stored) AS rows_added, count(*) AS rows_after,
    min(written_at) AS first_written, max(written_at) AS last_written
FROM (
    SELECT written_at, true AS is_stored FROM stored_reviews JOIN reviews USING (review_id)
    UNION ALL SELECT written_at, false FROM dated_incoming_reviews)
GROUP BY review_month
