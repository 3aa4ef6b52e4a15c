-- uses: track_pings, vehicle_tracks
WITH working AS (
    SELECT p.*
    FROM track_pings p JOIN vehicle_tracks USING (service_date, bus_code)
    WHERE candidate_shapes = 0 AND line_code IS DISTINCT FROM 'REC'
), votes AS (
    SELECT service_date, bus_code, route, count(DISTINCT gps_id) AS near_pings
    FROM working JOIN shape_points ON haversine_m(latitude, longitude, lat, lon) <= 100
    GROUP BY service_date, bus_code, route
    QUALIFY row_number() OVER (
        PARTITION BY service_date, bus_code ORDER BY near_pings DESC, route) = 1
)
SELECT service_date, bus_code, pings, route, coalesce(near_pings, 0) AS near_pings
FROM (SELECT service_date, bus_code, count(*) AS pings FROM working GROUP BY ALL)
LEFT JOIN votes USING (service_date, bus_code)
