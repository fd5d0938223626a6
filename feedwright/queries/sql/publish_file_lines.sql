SELECT line AS payload_text, strlen(line) AS payload_bytes, count(*) AS messages FROM covid_lines GROUP BY line
