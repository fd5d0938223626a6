SELECT if(error IS NULL, 'rows', 'errors') AS output,
    if(error IS NULL, fields['business_id'], NULL) AS business_id,
    error
FROM judged_businesses
