SELECT file_path, count(*) AS lines, count(error) AS rejected,
    min(line_no) FILTER (error IS NOT NULL) AS first_bad_line,
    if(rejected * 5 > lines, 'held', 'loaded') AS status,
    if(status = 'held', 0, lines - rejected) AS rows_loaded
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_id) AS line_no FROM judged_reviews)
GROUP BY file_path
