SELECT feed_id, a.stop_id AS stop_a, b.stop_id AS stop_b,
    haversine_m(a.stop_lat, a.stop_lon, b.stop_lat, b.stop_lon) AS distance_m,
    (a.parent_station = b.parent_station) IS TRUE AS same_station
FROM bus_stops a JOIN bus_stops b USING (feed_id)
WHERE stop_a < stop_b AND distance_m <= 1000
