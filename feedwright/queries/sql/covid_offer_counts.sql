WITH lists AS (
    SELECT business_id, Virtual_Services_Offered AS services,
        if(json_valid(highlights) AND regexp_matches(highlights, '^\s*\[')
            AND NOT regexp_matches(regexp_replace(highlights, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'),
            highlights, '[]') AS highlights
    FROM stored_covid
    WHERE business_id IS NOT NULL
),
identifiers AS (
    SELECT business_id, m.type, m.value ->> '$' AS offer
    FROM lists, json_each(highlights) e, json_each(if(e.type = 'OBJECT', e.value, '{}')) m
    WHERE m.key = 'identifier'
    QUALIFY m.id = max(m.id) OVER (PARTITION BY business_id, highlights, e.id)
)
SELECT kind, offer, count(DISTINCT business_id) AS businesses
FROM (
    SELECT 'highlight' AS kind, offer, business_id FROM identifiers WHERE type = 'VARCHAR'
    UNION ALL
    SELECT 'service', trim(entry, ' '), business_id FROM lists, unnest(string_split(services, ';')) entries(entry)
    WHERE lower(trim(entry, ' ')) NOT IN ('', 'false'))
GROUP BY ALL
