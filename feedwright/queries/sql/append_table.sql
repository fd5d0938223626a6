SELECT * FROM stored_covid UNION ALL SELECT * EXCLUDE (line_id) FROM incoming_covid
