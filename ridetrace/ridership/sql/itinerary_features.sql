-- uses: tap_journeys, journey_ends as point_pairs, geodesics
SELECT service_date, boarding_id, itinerary_id, card_num, from_stop_id, to_stop_id, to_stop_lat,
    to_stop_lon, num_bus_legs, num_bus_legs - 1 AS num_transfers, sch_start, sch_end, obs_start,
    obs_end, seconds_between(sch_start, sch_end) / 60 AS sch_duration_mins,
    seconds_between(obs_start, obs_end) / 60 AS obs_duration_mins,
    abs(seconds_between(obs_start, o_boarding_time)) AS start_diff_s,
    abs(seconds_between(obs_end, next_o_boarding_time)) AS next_start_diff_s,
    a.km AS origin_km, b.km AS next_origin_km,
    (obs_duration_mins > 0 AND obs_duration_mins < 120 AND start_diff_s < 5400
        AND origin_km < 0.1 AND next_origin_km < 2) IS TRUE AS is_valid
FROM tap_journeys
LEFT JOIN geodesics a ON a.lat1 = from_stop_lat AND a.lon1 = from_stop_lon
    AND a.lat2 = o_stop_lat AND a.lon2 = o_stop_lon
LEFT JOIN geodesics b ON b.lat1 = to_stop_lat AND b.lon1 = to_stop_lon
    AND b.lat2 = next_o_stop_lat AND b.lon2 = next_o_stop_lon
