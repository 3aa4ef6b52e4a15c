-- uses: local_legs, passages
SELECT service_date, request_id, itinerary_id, leg_id, bus_code, trip_num, event_time AS obs_start,
    route, from_stop_id, sch_start, seconds_between(sch_start, event_time) AS delay_s
FROM local_legs JOIN passages USING (service_date, route)
WHERE leg_mode = 'BUS' AND stop_id = from_stop_id AND abs(delay_s) < 5400
