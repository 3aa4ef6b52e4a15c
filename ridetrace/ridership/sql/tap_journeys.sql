-- uses: taps, tap_itinerary_legs, daily_feeds
WITH journeys AS (
    SELECT service_date, boarding_id, itinerary_id,
        first(from_stop_id ORDER BY leg_id) FILTER (leg_mode = 'BUS') AS from_stop_id,
        last(to_stop_id ORDER BY leg_id) FILTER (leg_mode = 'BUS') AS to_stop_id,
        (count(*) FILTER (leg_mode = 'BUS'))::int AS num_bus_legs,
        first(sch_start ORDER BY leg_id) AS sch_start, last(sch_end ORDER BY leg_id) AS sch_end,
        first(obs_start ORDER BY leg_id) AS obs_start, last(obs_end ORDER BY leg_id) AS obs_end
    FROM tap_itinerary_legs
    GROUP BY service_date, boarding_id, itinerary_id
)
SELECT journeys.*, taps.* EXCLUDE (service_date, boarding_id),
    f.stop_lat AS from_stop_lat, f.stop_lon AS from_stop_lon,
    t.stop_lat AS to_stop_lat, t.stop_lon AS to_stop_lon
FROM journeys
JOIN taps USING (service_date, boarding_id)
LEFT JOIN daily_feeds d USING (service_date)
LEFT JOIN bus_stops f ON f.feed_id = d.feed_id AND f.stop_id = from_stop_id
LEFT JOIN bus_stops t ON t.feed_id = d.feed_id AND t.stop_id = to_stop_id
