-- uses: taps, first_bus_legs, passages
SELECT service_date, boarding_id, itinerary_id, leg_id, route, from_stop_id, to_stop_id, bus_code,
    trip_num, o_boarding_time AS obs_start, min(event_time) AS obs_end,
    abs(seconds_between(sch_start, o_gps_time)) < 1800 AS near_schedule
FROM taps
JOIN first_bus_legs USING (service_date, request_id)
JOIN passages USING (service_date, route)
WHERE NOT at_turnstile AND route = tap_route AND from_stop_id = o_stop_id
    AND bus_code = o_bus_code AND trip_num = o_trip_num AND stop_id = to_stop_id
    AND event_time > o_boarding_time
GROUP BY ALL
