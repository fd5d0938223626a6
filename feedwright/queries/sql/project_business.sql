SELECT * EXCLUDE (file_path, landed_at) FROM incoming_businesses
