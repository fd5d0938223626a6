SELECT message_id, m.business_id, delivery_or_takeout, Covid_Banner,
    b.business_id IS NOT NULL AS listed, name, city, state
FROM incoming_messages m
LEFT JOIN businesses b ON b.business_id = m.business_id
