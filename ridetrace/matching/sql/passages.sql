SELECT DISTINCT service_date, normal_route(route) AS route, bus_code, trip_num, stop_id, event_time
FROM stop_events
WHERE bus_code IS NOT NULL AND trip_num IS NOT NULL AND event_time IS NOT NULL
