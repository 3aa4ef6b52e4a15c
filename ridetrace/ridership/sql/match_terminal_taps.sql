-- uses: taps, first_bus_legs, daily_feeds
SELECT service_date, boarding_id, itinerary_id, o_stop_id AS station_id, leg_id, route, from_stop_id
FROM taps
JOIN first_bus_legs USING (service_date, request_id)
JOIN daily_feeds USING (service_date)
JOIN bus_stops USING (feed_id)
WHERE at_turnstile AND stop_id = from_stop_id AND parent_station = o_stop_id
    AND (tap_route IS DISTINCT FROM '021' OR route = '021')
