-- uses: track_pings
SELECT a.service_date, a.gps_id, a.bus_code, b.gps_id AS next_gps_id,
    haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) AS step_m,
    seconds_between(a.ping_time, b.ping_time) AS step_s,
    3.6 * step_m / nullif(step_s, 0) AS speed_kmh
FROM track_pings a
LEFT JOIN track_pings b
    ON a.service_date = b.service_date AND a.bus_code = b.bus_code AND b.idx = a.idx + 1
