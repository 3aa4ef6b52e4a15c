SELECT DISTINCT service_date, request_id, fetched_at,
    if(json_valid(response_json), response_json, NULL) AS body
FROM plan_responses
WHERE json_type(body, '$.plan.itineraries') = 'ARRAY'
