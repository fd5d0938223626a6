SELECT file_path, count(*) AS lines, count(*) AS line_ids, sum(strlen(line))::BIGINT AS bytes
FROM business_lines
GROUP BY file_path
