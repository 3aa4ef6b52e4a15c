-- uses: track_pings, vehicle_tracks, shape_profiles, trip_bounds
WITH openers AS (
    SELECT service_date, bus_code, shape_id, count(*) AS trips,
        arg_min(first_idx, trip_num) AS idx, arg_min(last_idx - first_idx, trip_num) AS span
    FROM trip_bounds
    GROUP BY ALL
), candidates AS (
    SELECT service_date, bus_code, s.*, trips, span, ping_time,
        row_number() OVER (track ORDER BY idx NULLS FIRST, shape_id) AS place,
        CASE
            WHEN bool_or(is_loop) OVER track AND count(*) OVER track > 1 THEN 'loop'
            WHEN count(*) OVER track > 2 AND count(*) FILTER (trips > 1) OVER track > 1 THEN 'pair'
            ELSE 'all'
        END AS method
    FROM vehicle_tracks
    JOIN shape_profiles s USING (route)
    LEFT JOIN openers USING (service_date, bus_code, shape_id)
    LEFT JOIN track_pings USING (service_date, bus_code, idx)
    WINDOW track AS (PARTITION BY service_date, bus_code)
), finalists AS (
    SELECT * FROM candidates
    WHERE method = 'pair' AND trips > 1
    QUALIFY row_number() OVER (PARTITION BY service_date, bus_code ORDER BY place) <= 2
), winners AS (
    SELECT * FROM finalists
    QUALIFY row_number() OVER (
        PARTITION BY service_date, bus_code ORDER BY span DESC, place DESC) = 1
)
SELECT service_date, bus_code, shape_id, place::int AS choice_order
FROM candidates
WHERE method = 'all'
UNION ALL
SELECT service_date, bus_code, first(shape_id ORDER BY ping_time, span DESC, place), 1
FROM candidates
WHERE method = 'loop' AND trips > 0
GROUP BY service_date, bus_code
UNION ALL
SELECT service_date, bus_code, shape_id, 1 FROM winners
UNION ALL
SELECT service_date, bus_code, arg_min(c.shape_id, c.place), 2
FROM winners w JOIN candidates c USING (service_date, bus_code)
WHERE haversine_m(c.end_lat, c.end_lon, w.start_lat, w.start_lon) < c.max_gap_m
    AND haversine_m(c.start_lat, c.start_lon, w.end_lat, w.end_lon) < c.max_gap_m
GROUP BY service_date, bus_code
