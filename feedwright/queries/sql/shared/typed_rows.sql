incoming_reviews AS (
    SELECT line_id, file_path, landed_at,
        fields['review_id'] AS review_id, fields['user_id'] AS user_id, fields['business_id'] AS business_id,
        try_cast(fields['stars'] AS DOUBLE) AS stars, fields['date'] AS date, fields['text'] AS text,
        try_cast(fields['useful'] AS BIGINT) AS useful, try_cast(fields['funny'] AS BIGINT) AS funny,
        try_cast(fields['cool'] AS BIGINT) AS cool
    FROM judged_reviews
    WHERE error IS NULL
),
incoming_businesses AS (
    SELECT line_id, file_path, landed_at,
        fields['business_id'] AS business_id, fields['name'] AS name, fields['address'] AS address,
        fields['city'] AS city, fields['state'] AS state, fields['postal_code'] AS postal_code,
        try_cast(fields['latitude'] AS DOUBLE) AS latitude, try_cast(fields['longitude'] AS DOUBLE) AS longitude,
        try_cast(fields['stars'] AS DOUBLE) AS stars, try_cast(fields['review_count'] AS BIGINT) AS review_count,
        try_cast(fields['is_open'] AS BIGINT) AS is_open, fields['categories'] AS categories,
        fields['hours'] IS NOT NULL AS has_hours,
        days['Monday'] AS hours_monday, days['Tuesday'] AS hours_tuesday, days['Wednesday'] AS hours_wednesday,
        days['Thursday'] AS hours_thursday, days['Friday'] AS hours_friday, days['Saturday'] AS hours_saturday,
        days['Sunday'] AS hours_sunday
    FROM judged_businesses
    LEFT JOIN (
        SELECT id AS line_id, map_from_entries(list((key, value))) AS days
        FROM (
            SELECT m.id, d.key, d.value ->> '$' AS value
            FROM judged_businesses_members m, json_each(if(m.key = 'hours' AND m.type = 'OBJECT', m.value, '{}')) d
            QUALIFY d.id = max(d.id) OVER (PARTITION BY m.id, d.key))
        GROUP BY id) USING (line_id)
    WHERE error IS NULL
),
incoming_covid AS (
    SELECT line_id, fields['business_id'] AS business_id, fields['highlights'] AS highlights,
        fields['delivery or takeout'] AS delivery_or_takeout, fields['Grubhub enabled'] AS Grubhub_enabled,
        fields['Call To Action enabled'] AS Call_To_Action_enabled,
        fields['Request a Quote Enabled'] AS Request_a_Quote_Enabled, fields['Covid Banner'] AS Covid_Banner,
        fields['Temporary Closed Until'] AS Temporary_Closed_Until,
        fields['Virtual Services Offered'] AS Virtual_Services_Offered
    FROM judged_covid
    WHERE error IS NULL
),
incoming_messages AS (
    SELECT message_id, published_at, fields['business_id'] AS business_id, fields['highlights'] AS highlights,
        fields['delivery or takeout'] AS delivery_or_takeout, fields['Grubhub enabled'] AS Grubhub_enabled,
        fields['Call To Action enabled'] AS Call_To_Action_enabled,
        fields['Request a Quote Enabled'] AS Request_a_Quote_Enabled, fields['Covid Banner'] AS Covid_Banner,
        fields['Temporary Closed Until'] AS Temporary_Closed_Until,
        fields['Virtual Services Offered'] AS Virtual_Services_Offered
    FROM judged_messages
    WHERE error IS NULL
),
dated_incoming_reviews AS (
    SELECT *, CASE WHEN strftime(try_cast(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date AND length(date) = 19
        AND date >= '0001' THEN try_cast(date AS TIMESTAMP) AT TIME ZONE 'UTC' END AS written_at
    FROM incoming_reviews
),
reviews AS (
    SELECT DISTINCT *, if(stars BETWEEN 1 AND 5, stars, NULL) AS rating,
        CASE WHEN strftime(try_cast(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date AND length(date) = 19
            AND date >= '0001' THEN try_cast(date AS TIMESTAMP) AT TIME ZONE 'UTC' END AS written_at,
        (written_at AT TIME ZONE 'UTC')::DATE AS written_day
    FROM stored_reviews
),
businesses AS (
    SELECT DISTINCT * EXCLUDE (hours), hours IS NOT NULL AS has_hours,
        hours.Monday AS hours_monday, hours.Tuesday AS hours_tuesday, hours.Wednesday AS hours_wednesday,
        hours.Thursday AS hours_thursday, hours.Friday AS hours_friday, hours.Saturday AS hours_saturday,
        hours.Sunday AS hours_sunday
    FROM stored_businesses
),
current_businesses AS (
    SELECT * FROM (SELECT * FROM incoming_businesses UNION ALL BY NAME SELECT * FROM businesses)
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY landed_at DESC NULLS LAST, line_id DESC) = 1
),
business_categories AS (
    SELECT DISTINCT business_id, lower(trim(entry, ' ')) AS category
    FROM businesses, unnest(string_split(categories, ',')) entries(entry)
    WHERE trim(entry, ' ') != ''
),
opening_days AS (
    SELECT business_id, state, is_open, day - 1 AS day, raw,
        ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][day] AS weekday,
        try_cast(regexp_split_to_array(raw, '[:-]') AS INT[]) AS parts,
        regexp_full_match(raw, '\d\d?:\d\d?-\d\d?:\d\d?')
            AND parts[1] < 24 AND parts[2] < 60 AND parts[3] < 24 AND parts[4] < 60 AS valid,
        if(valid, parts[1] * 60 + parts[2], NULL) AS open_minute,
        if(valid, open_minute + (parts[3] * 60 + parts[4] - open_minute + 1439) % 1440 + 1, NULL) AS close_minute
    FROM businesses, unnest([
        hours_monday, hours_tuesday, hours_wednesday, hours_thursday, hours_friday, hours_saturday, hours_sunday
    ]) WITH ORDINALITY days(raw, day)
    WHERE raw IS NOT NULL
),
mapped AS (
    SELECT * FROM businesses WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
distances AS (
    -- A hundredth of a degree of latitude is over a kilometre, more than any radius in use.
    SELECT a.business_id, b.business_id AS other,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
        ))) AS metres
    FROM mapped a
    JOIN mapped b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
)
