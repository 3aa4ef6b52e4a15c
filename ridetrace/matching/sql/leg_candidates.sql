-- uses: local_legs, passages
SELECT l.service_date, request_id, itinerary_id, leg_id, a.bus_code, a.trip_num,
    a.event_time AS obs_start, b.event_time AS obs_end,
    abs(seconds_between(sch_start, obs_start)) AS start_diff_s,
    abs(seconds_between(sch_end, obs_end)) AS end_diff_s
FROM local_legs l
JOIN passages a
    ON a.service_date = l.service_date AND a.route = l.route AND a.stop_id = from_stop_id
JOIN passages b
    ON b.service_date = l.service_date AND b.route = l.route AND b.stop_id = to_stop_id
    AND b.bus_code = a.bus_code AND b.trip_num = a.trip_num AND b.event_time > a.event_time
WHERE leg_mode = 'BUS'
