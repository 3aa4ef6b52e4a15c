-- uses: daily_feeds
SELECT DISTINCT service_date, request_id, itinerary_id, leg_id, leg_mode,
    if(leg_mode = 'BUS', normal_route(route), route) AS route,
    start_utc - INTERVAL 3 HOUR AS sch_start, end_utc - INTERVAL 3 HOUR AS sch_end,
    d.feed_id, from_stop_id, to_stop_id,
    f.parent_station AS from_parent_station, t.parent_station AS to_parent_station,
    f.stop_lat AS from_stop_lat, f.stop_lon AS from_stop_lon,
    t.stop_lat AS to_stop_lat, t.stop_lon AS to_stop_lon
FROM planned_legs
LEFT JOIN daily_feeds d USING (service_date)
LEFT JOIN bus_stops f ON f.feed_id = d.feed_id AND f.stop_id = from_stop_id
LEFT JOIN bus_stops t ON t.feed_id = d.feed_id AND t.stop_id = to_stop_id
