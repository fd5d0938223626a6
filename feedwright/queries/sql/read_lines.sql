SELECT line FROM business_lines
