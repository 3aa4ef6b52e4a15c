-- uses: leg_candidates
SELECT * FROM leg_candidates
QUALIFY row_number() OVER (
    PARTITION BY service_date, request_id, itinerary_id, leg_id
    ORDER BY start_diff_s, end_diff_s, obs_end, bus_code, trip_num, obs_start) = 1
