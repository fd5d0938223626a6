spec(feed, position, key, type, required) AS (
    VALUES
        ('review', 1, 'review_id', 'STRING', true),
        ('review', 2, 'user_id', 'STRING', true),
        ('review', 3, 'business_id', 'STRING', true),
        ('review', 4, 'stars', 'DOUBLE', false),
        ('review', 5, 'date', 'STRING', false),
        ('review', 6, 'text', 'STRING', false),
        ('review', 7, 'useful', 'BIGINT', false),
        ('review', 8, 'funny', 'BIGINT', false),
        ('review', 9, 'cool', 'BIGINT', false),
        ('business', 1, 'business_id', 'STRING', true),
        ('business', 2, 'name', 'STRING', false),
        ('business', 3, 'address', 'STRING', false),
        ('business', 4, 'city', 'STRING', false),
        ('business', 5, 'state', 'STRING', false),
        ('business', 6, 'postal_code', 'STRING', false),
        ('business', 7, 'latitude', 'DOUBLE', false),
        ('business', 8, 'longitude', 'DOUBLE', false),
        ('business', 9, 'stars', 'DOUBLE', false),
        ('business', 10, 'review_count', 'BIGINT', false),
        ('business', 11, 'is_open', 'BIGINT', false),
        ('business', 12, 'categories', 'STRING', false),
        ('business', 13, 'hours', 'OBJECT', false),
        ('covid', 1, 'business_id', 'STRING', false),
        ('covid', 2, 'highlights', 'STRING', false),
        ('covid', 3, 'delivery or takeout', 'STRING', false),
        ('covid', 4, 'Grubhub enabled', 'STRING', false),
        ('covid', 5, 'Call To Action enabled', 'STRING', false),
        ('covid', 6, 'Request a Quote Enabled', 'STRING', false),
        ('covid', 7, 'Covid Banner', 'STRING', false),
        ('covid', 8, 'Temporary Closed Until', 'STRING', false),
        ('covid', 9, 'Virtual Services Offered', 'STRING', false)
),
all_lines AS (
    SELECT *, feed || line_id AS feed_line
    FROM (
        SELECT 'review' AS feed, * FROM review_lines
        UNION ALL SELECT 'business', * FROM business_lines
        UNION ALL SELECT 'covid', * FROM covid_lines)
)
