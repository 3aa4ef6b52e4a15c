-- uses: itinerary_features
SELECT service_date, boarding_id, card_num, itinerary_id, from_stop_id, to_stop_id, to_stop_lat,
    to_stop_lon, obs_start, obs_end, obs_duration_mins, num_transfers
FROM itinerary_features
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY service_date, boarding_id ORDER BY obs_duration_mins, itinerary_id) = 1
