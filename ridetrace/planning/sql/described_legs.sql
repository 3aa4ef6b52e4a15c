-- uses: flatten_plan_responses
SELECT * FROM flatten_plan_responses
QUALIFY bool_and(start_utc IS NOT NULL AND end_utc IS NOT NULL AND leg_mode IS NOT NULL)
    OVER (PARTITION BY service_date, request_id, itinerary_id)
