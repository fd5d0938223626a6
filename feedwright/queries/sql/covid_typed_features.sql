SELECT line_id, business_id,
    MAP {'true': true, 'false': false}[lower(delivery_or_takeout)] AS delivery,
    MAP {'true': true, 'false': false}[lower(Grubhub_enabled)] AS delivery_partner,
    MAP {'true': true, 'false': false}[lower(Call_To_Action_enabled)] AS call_to_action,
    MAP {'true': true, 'false': false}[lower(Request_a_Quote_Enabled)] AS request_quote,
    if(lower(Covid_Banner) IN ('', 'false'), NULL, Covid_Banner) AS banner,
    lower(coalesce(Temporary_Closed_Until, '')) NOT IN ('', 'false') AS closure_announced,
    CASE WHEN strftime(until, '%Y-%m-%dT%H:%M:%S') = Temporary_Closed_Until AND year(until) BETWEEN 1 AND 9999
        THEN until AT TIME ZONE 'UTC' END AS closed_until
FROM (SELECT *, try_cast(Temporary_Closed_Until AS TIMESTAMP) AS until FROM incoming_covid)
