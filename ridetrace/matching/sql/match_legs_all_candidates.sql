-- uses: local_legs, banded_candidates
SELECT * EXCLUDE (duration_mins), seconds_between(obs_start, obs_end) / 60 AS obs_duration_mins,
    end_diff_s <= 3600 AS end_in_band
FROM local_legs
LEFT JOIN banded_candidates USING (service_date, request_id, itinerary_id, leg_id)
QUALIFY bool_and(leg_mode = 'WALK' OR bus_code IS NOT NULL)
    OVER (PARTITION BY service_date, request_id, itinerary_id)
