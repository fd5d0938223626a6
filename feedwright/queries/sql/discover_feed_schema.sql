WITH RECURSIVE nodes AS (
    SELECT d.id AS line_id, n.id, n.parent, n.key, n.type, n.value::VARCHAR AS text
    FROM judged_businesses_documents d, json_tree(if(d.root_type = 'OBJECT', d.text, '{}')) n
    QUALIFY n.id = max(n.id) OVER (PARTITION BY d.id, n.parent, n.key)
),
visited AS (
    SELECT line_id, id, type, text, '$' AS json_path FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT n.line_id, n.id, n.type, n.text, v.json_path || if(v.type = 'ARRAY', '[]', '.' || n.key)
    FROM visited v JOIN nodes n ON n.line_id = v.line_id AND n.parent = v.id
)
SELECT json_path,
    CASE WHEN type = 'VARCHAR' THEN 'string'
         WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
         ELSE if(regexp_full_match(text, '-?\d+'), 'integer', 'float') END AS json_type,
    count(*) AS occurrences, count(DISTINCT line_id) AS lines
FROM visited
WHERE json_path != '$'
GROUP BY ALL
