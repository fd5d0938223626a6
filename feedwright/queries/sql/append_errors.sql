SELECT error FROM (SELECT error FROM judged_businesses UNION ALL SELECT error FROM judged_covid) WHERE error IS NOT NULL
