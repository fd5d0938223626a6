SELECT * EXCLUDE (line_id, file_path, landed_at), line_id AS source_line_id FROM current_businesses
