SELECT line_id, error FROM judged_covid WHERE error_kind = 'missing_key'
