SELECT DISTINCT service_date, route, bus_code, trip_num, from_stop_id, sch_start, obs_start,
    seconds_between(sch_start, obs_start) AS delay_s
FROM matched_legs
WHERE leg_mode = 'BUS' AND route IS NOT NULL AND bus_code IS NOT NULL AND trip_num IS NOT NULL
    AND from_stop_id IS NOT NULL AND obs_start IS NOT NULL
