-- uses: track_pings, shape_profiles
WITH hits AS (
    SELECT service_date, bus_code, shape_id, idx, ping_time,
        haversine_m(latitude, longitude, start_lat, start_lon) AS metres,
        lag(ping_time) OVER (PARTITION BY service_date, bus_code, shape_id ORDER BY idx) AS seen
    FROM track_pings JOIN shape_profiles ON route = line_code
    WHERE metres < threshold_m
), numbered AS (
    SELECT *, count(*) FILTER (seconds_between(seen, ping_time) > 600)
        OVER (PARTITION BY service_date, bus_code, shape_id ORDER BY idx) AS stay
    FROM hits
)
SELECT service_date, bus_code, shape_id, min(ping_time) AS arrived, max(ping_time) AS departed,
    count(*) AS pings, min(metres) AS closest_m
FROM numbered
GROUP BY service_date, bus_code, shape_id, stay
