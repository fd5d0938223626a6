SELECT error FROM judged_messages WHERE error IS NOT NULL
