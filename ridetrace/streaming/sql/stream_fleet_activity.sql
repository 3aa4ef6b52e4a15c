SELECT time_bucket(INTERVAL 10 MINUTE, ping_time) AS window_start, line_code, count(*) AS pings,
    count(DISTINCT bus_code) AS buses
FROM gps_pings
WHERE bus_code IS NOT NULL AND ping_time IS NOT NULL
GROUP BY ALL
