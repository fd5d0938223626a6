SELECT line_id,
    try_cast(regexp_extract(fields['stars'], '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS stars,
    try_cast(regexp_extract(fields['useful'], '^-?(0|[1-9]\d*)$') AS BIGINT) AS useful,
    try_cast(regexp_extract(fields['funny'], '^-?(0|[1-9]\d*)$') AS BIGINT) AS funny,
    try_cast(regexp_extract(fields['cool'], '^-?(0|[1-9]\d*)$') AS BIGINT) AS cool,
    error
FROM judged_reviews
WHERE error IS NULL OR error_kind IN ('required_null', 'type_mismatch')
