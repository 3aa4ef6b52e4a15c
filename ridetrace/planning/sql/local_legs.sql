SELECT DISTINCT service_date, request_id, itinerary_id, leg_id, leg_mode,
    normal_route(route) AS route, from_stop_id, to_stop_id,
    start_utc - INTERVAL 3 HOUR AS sch_start, end_utc - INTERVAL 3 HOUR AS sch_end, duration_mins
FROM planned_legs
