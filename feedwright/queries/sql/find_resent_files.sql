SELECT feed, file_path,
    first(file_path) OVER (PARTITION BY feed, content ORDER BY landed_at, file_path) AS original_path,
    len(content) AS lines
FROM (
    SELECT feed, file_path, min(landed_at) AS landed_at, list(line ORDER BY line) AS content
    FROM all_lines
    GROUP BY ALL)
QUALIFY original_path != file_path
