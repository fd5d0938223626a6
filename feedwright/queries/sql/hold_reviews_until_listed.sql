WITH runs AS (
    SELECT DISTINCT landed_at,
        1 + (landed_at >= TIMESTAMPTZ '2020-08-08 00:00:00+00')::INT
            + (landed_at >= TIMESTAMPTZ '2020-08-15 00:00:00+00')::INT
            + (landed_at >= TIMESTAMPTZ '2020-08-22 00:00:00+00')::INT AS run
    FROM all_lines
),
known AS (
    SELECT business_id, min(run) AS since
    FROM (
        SELECT business_id, run FROM incoming_businesses JOIN runs USING (landed_at)
        UNION ALL SELECT business_id, 1 FROM stored_businesses)
    GROUP BY business_id
)
SELECT line_id, review_id, business_id, run AS arrived_run, if(since IS NULL, NULL, greatest(run, since)) AS loaded_run
FROM incoming_reviews
JOIN runs USING (landed_at)
LEFT JOIN known USING (business_id)
