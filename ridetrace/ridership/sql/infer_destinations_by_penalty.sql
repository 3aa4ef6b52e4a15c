-- uses: itinerary_features, infer_destinations
SELECT service_date, boarding_id, f.card_num, f.itinerary_id, f.to_stop_id,
    2 * start_diff_s + seconds_between(f.obs_start, f.obs_end) + 10 * f.num_transfers AS penalty,
    f.to_stop_id = quickest.to_stop_id AS same_destination
FROM itinerary_features f JOIN infer_destinations quickest USING (service_date, boarding_id)
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY service_date, boarding_id ORDER BY penalty, f.itinerary_id) = 1
