${name}_documents AS (
    -- DuckDB's parser lets trailing commas, NaN and Infinity pass, so they are looked for outside the strings.
    SELECT id, text, is_bad_utf8,
        CASE WHEN json_valid(text)
            AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN json_type(text) END AS root_type
    FROM (
        SELECT DISTINCT $id AS id,
            if(typeof($column) = 'BLOB', try(decode($column::BLOB)), $column::VARCHAR) AS text,
            $column IS NOT NULL AND text IS NULL AS is_bad_utf8
        FROM $table)
),
${name}_members AS (
    SELECT d.id, m.key, m.type, m.value ->> '$$' AS value
    FROM ${name}_documents d, json_each(if(d.root_type = 'OBJECT', d.text, '{}')) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY d.id, m.key)
),
${name}_checks AS (
    SELECT d.id, d.is_bad_utf8, d.root_type,
        arg_min(s.key, s.position) FILTER (m.key IS NULL) AS absent_key,
        arg_min(s.key, s.position) FILTER (s.required AND m.value IS NULL) AS null_key,
        arg_min(s.key, s.position) FILTER (m.value IS NOT NULL AND NOT CASE s.type
            WHEN 'DOUBLE' THEN regexp_full_match(m.value, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            WHEN 'BIGINT' THEN regexp_full_match(m.value, '-?(0|[1-9]\d*)') AND try_cast(m.value AS BIGINT) IS NOT NULL
            WHEN 'OBJECT' THEN m.type = 'OBJECT'
            ELSE true END) AS misfit_key,
        map_from_entries(list((s.key, m.value))) AS fields
    FROM ${name}_documents d
    JOIN spec s ON s.feed = '$feed'
    LEFT JOIN ${name}_members m ON m.id = d.id AND m.key = s.key
    GROUP BY ALL
),
$name AS (
    SELECT r.*, c.root_type, c.fields,
        unnest(CASE
            WHEN is_bad_utf8 THEN {error_kind: 'invalid_utf8', error: 'invalid UTF-8'}
            WHEN root_type IS NULL THEN {error_kind: 'malformed_json', error: 'malformed JSON'}
            WHEN root_type != 'OBJECT' THEN {error_kind: 'not_object', error: 'not a JSON object'}
            WHEN absent_key IS NOT NULL THEN {error_kind: 'missing_key', error: '''' || absent_key || ''''}
            WHEN null_key IS NOT NULL THEN {error_kind: 'required_null', error: 'required field is null: ' || null_key}
            WHEN misfit_key IS NOT NULL THEN {error_kind: 'type_mismatch', error: 'type mismatch: ' || misfit_key}
        END)
    FROM $table r
    JOIN ${name}_checks c ON c.id = r.$id
)
