SELECT hex(line) AS payload_hex FROM business_lines
