WITH objects AS (SELECT feed, feed_line AS id, landed_at FROM all_as_reviews WHERE root_type = 'OBJECT'),
seen AS (SELECT * FROM objects JOIN all_as_reviews_members USING (id))
SELECT feed, key AS json_key, bool_or(spec.position IS NOT NULL) AS declared, count(id) AS present,
    coalesce(any_value(total), 0) - count(id) AS absent, count(id) - count(value) AS null_values,
    min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM seen
FULL JOIN spec USING (feed, key)
LEFT JOIN (SELECT feed, count(*) AS total FROM objects GROUP BY feed) USING (feed)
GROUP BY feed, key
