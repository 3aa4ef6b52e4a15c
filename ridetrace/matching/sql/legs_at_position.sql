SELECT DISTINCT service_date, request_id, itinerary_id, leg_id, leg_mode, route, bus_code, trip_num,
    from_stop_id, to_stop_id, sch_start, sch_end, obs_start, obs_end,
    seconds_between(obs_start, obs_end) / 60 AS obs_duration_mins
FROM matched_legs
WHERE leg_id = 4
