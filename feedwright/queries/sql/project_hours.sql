SELECT line_id, business_id, COLUMNS('hours') FROM incoming_businesses
