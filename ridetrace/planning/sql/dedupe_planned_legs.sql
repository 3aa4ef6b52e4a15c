SELECT service_date, request_id, itinerary_id, leg_id, plan_date, start_utc, end_utc, leg_mode,
    route, from_stop_id, to_stop_id, duration_mins, count(*) OVER same_leg AS itineraries
FROM (SELECT DISTINCT * FROM planned_legs)
WINDOW same_leg AS (
    PARTITION BY service_date, plan_date, request_id, leg_id, end_utc, leg_mode, route,
        duration_mins, from_stop_id, to_stop_id)
QUALIFY itinerary_id = min(itinerary_id) OVER same_leg
