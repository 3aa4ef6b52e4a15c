-- uses: matched_pings, stop_vertices
WITH anchors AS (
    SELECT m.* RENAME (shape_seq AS seq), latitude, longitude
    FROM matched_pings m JOIN gps_pings USING (service_date, gps_id)
    WHERE shape_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_date, m.bus_code, trip_num, shape_id, shape_seq
        ORDER BY m.ping_time DESC, gps_id DESC) = 1
), vertices AS (
    SELECT *,
        lag(ping_time IGNORE NULLS) OVER along AS t0,
        lead(ping_time IGNORE NULLS) OVER along AS t1,
        lag(if(gps_id IS NULL, NULL, dist_m) IGNORE NULLS) OVER along AS d0,
        lead(if(gps_id IS NULL, NULL, dist_m) IGNORE NULLS) OVER along AS d1
    FROM (SELECT DISTINCT service_date, bus_code, trip_num, shape_id FROM anchors)
    JOIN shape_points USING (shape_id)
    LEFT JOIN anchors USING (service_date, bus_code, trip_num, shape_id, seq)
    WINDOW along AS (PARTITION BY service_date, bus_code, trip_num, shape_id ORDER BY seq)
), timed AS (
    SELECT *, if(d0 = d1, 0, (dist_m - d0) / (d1 - d0)) * seconds_between(t0, t1) AS offset_s
    FROM vertices
)
SELECT service_date, bus_code, trip_num, shape_id, seq AS shape_seq, stop_id, route,
    route_frequency, lat AS shape_lat, lon AS shape_lon, dist_m, gps_id, latitude AS gps_lat,
    longitude AS gps_lon, snap_m,
    coalesce(ping_time, date_trunc('second', t0 + to_microseconds(round(offset_s * 1e6)::bigint)))
        AS event_time,
    coalesce(problem, 'BETWEEN') AS problem
FROM timed JOIN (SELECT shape_id, seq, stop_id FROM stop_vertices) USING (shape_id, seq)
