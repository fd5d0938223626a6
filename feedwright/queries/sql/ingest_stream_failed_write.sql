-- Only the write that failed is tried again, so the drill stores nothing twice.
SELECT if(error IS NULL, 'data', 'error') AS sink,
    if(error IS NULL, fields['business_id'], NULL) AS business_id,
    count(*) AS stored_rows
FROM judged_messages
GROUP BY ALL
