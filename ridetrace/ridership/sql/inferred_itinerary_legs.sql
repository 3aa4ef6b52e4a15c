-- uses: tap_itinerary_legs, infer_destinations, daily_feeds
SELECT service_date, boarding_id, itinerary_id, leg_id, leg_mode, route, bus_code, trip_num,
    from_stop_id, to_stop_id, sch_start, sch_end, obs_start, obs_end, card_num,
    f.stop_lat AS from_stop_lat, f.stop_lon AS from_stop_lon,
    t.stop_lat AS to_stop_lat, t.stop_lon AS to_stop_lon
FROM tap_itinerary_legs
SEMI JOIN infer_destinations USING (service_date, boarding_id, itinerary_id)
LEFT JOIN daily_feeds d USING (service_date)
LEFT JOIN bus_stops f ON f.feed_id = d.feed_id AND f.stop_id = from_stop_id
LEFT JOIN bus_stops t ON t.feed_id = d.feed_id AND t.stop_id = to_stop_id
