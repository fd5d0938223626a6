SELECT error FROM (SELECT error FROM judged_reviews UNION ALL SELECT error FROM judged_messages) WHERE error IS NOT NULL
