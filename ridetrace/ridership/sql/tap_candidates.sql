-- uses: match_vehicle_taps, leg_candidates
WITH tapped AS (SELECT *, boarding_id AS request_id FROM match_vehicle_taps)
SELECT service_date, request_id, itinerary_id, leg_id, bus_code, trip_num, obs_start, obs_end
FROM tapped
UNION ALL
SELECT c.* EXCLUDE (start_diff_s, end_diff_s)
FROM leg_candidates c JOIN tapped USING (service_date, request_id, itinerary_id)
WHERE c.leg_id > tapped.leg_id
