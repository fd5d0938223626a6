SELECT error, count(*) AS records FROM judged_reviews WHERE error IS NOT NULL GROUP BY error
UNION ALL
SELECT NULL, count(*) FROM incoming_reviews
