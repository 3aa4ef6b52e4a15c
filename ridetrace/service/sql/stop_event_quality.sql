SELECT service_date, route, count(*) AS events, count(*) - count(event_time) AS untimed,
    count(event_time) FILTER (problem = 'BETWEEN') AS interpolated,
    count(event_time) FILTER (problem = 'NO_PROBLEM') AS observed,
    count(event_time) FILTER (problem = 'TRIP_PROBLEM') AS trip_problems,
    count(event_time) FILTER (problem = 'OUTLIER_POINT') AS outliers,
    count(DISTINCT bus_code) AS buses, avg(snap_m) AS mean_snap_m
FROM (SELECT DISTINCT * REPLACE (normal_route(route) AS route) FROM stop_events)
GROUP BY service_date, route
