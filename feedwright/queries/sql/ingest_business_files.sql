SELECT * EXCLUDE (line_id, file_path, landed_at) FROM incoming_businesses
