-- uses: track_pings, vehicle_tracks, shape_profiles
WITH measured AS (
    SELECT service_date, bus_code, shape_id, is_loop, idx, gps_id, ping_time,
        haversine_m(latitude, longitude, start_lat, start_lon) AS start_m,
        haversine_m(latitude, longitude, end_lat, end_lon) AS end_m,
        CASE WHEN start_m < threshold_m THEN 'START' WHEN end_m < threshold_m THEN 'END' END AS hit
    FROM track_pings
    JOIN vehicle_tracks USING (service_date, bus_code)
    JOIN shape_profiles USING (route)
    WHERE line_code IS DISTINCT FROM 'REC'
), hits AS (
    SELECT *,
        lag(ping_time) OVER (PARTITION BY service_date, bus_code, shape_id ORDER BY idx) AS seen,
        coalesce(seconds_between(seen, ping_time) > 600, true) AS is_trigger
    FROM measured
    WHERE hit IS NOT NULL
), openings AS (
    SELECT *, is_trigger AND NOT EXISTS (
        SELECT 1 FROM hits b
        WHERE b.service_date = a.service_date AND b.bus_code = a.bus_code
            AND b.shape_id = a.shape_id AND b.idx = a.idx - 1 AND b.is_trigger AND b.hit = a.hit
    ) AS opens
    FROM hits a
), numbered AS (
    SELECT service_date, bus_code, shape_id,
        (sum(opens::int) OVER (PARTITION BY service_date, bus_code, shape_id ORDER BY idx))::int
            AS visit_num,
        if(is_loop, 'START', hit) AS kind, idx, gps_id, ping_time,
        if(kind = 'START', start_m, end_m) AS distance_m
    FROM openings
)
SELECT * FROM numbered
QUALIFY row_number() OVER (
    PARTITION BY service_date, bus_code, shape_id, visit_num, kind ORDER BY distance_m, idx) = 1
