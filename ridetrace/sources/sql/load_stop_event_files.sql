SELECT service_date, bus_code, trip_num, shape_id, shape_seq, stop_id, normal_route(route) AS route,
    route_frequency, shape_lat, shape_lon, dist_m, gps_id, gps_lat, gps_lon, snap_m, event_time,
    problem, count(*) AS copies
FROM stop_events
WHERE service_date BETWEEN '2019-05-09' AND '2019-05-12'
GROUP BY ALL
