-- uses: infer_destinations, tap_itinerary_legs
SELECT service_date, boarding_id, nullif(d.card_num, '') AS card_num, itinerary_id, d.to_stop_id,
    d.obs_start, d.obs_end, count(*) AS legs,
    string_agg(route, '>' ORDER BY leg_id) FILTER (leg_mode = 'BUS') AS routes,
    (sum(seconds_between(l.obs_start, l.obs_end)) FILTER (leg_mode = 'BUS'))::bigint AS ride_s
FROM infer_destinations d JOIN tap_itinerary_legs l USING (service_date, boarding_id, itinerary_id)
GROUP BY ALL
