SELECT * EXCLUDE (line_id) FROM incoming_covid
