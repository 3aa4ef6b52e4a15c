-- uses: track_pings, trip_segments, shape_profiles
WITH inside AS (
    SELECT service_date, gps_id, trip_num, bus_code, ping_time, shape_id, is_problem,
        min({metres: haversine_m(latitude, longitude, lat, lon), reversed_seq: -seq}) AS nearest
    FROM track_pings
    JOIN trip_segments USING (service_date, bus_code)
    JOIN shape_points USING (shape_id)
    WHERE idx BETWEEN first_idx AND last_idx
    GROUP BY ALL
), coded AS (
    SELECT service_date, gps_id, trip_num, bus_code, ping_time, shape_id,
        -nearest.reversed_seq AS shape_seq, nearest.metres AS snap_m,
        CASE WHEN is_problem THEN -2 WHEN snap_m > threshold_m THEN -3 ELSE 0 END AS problem_code
    FROM inside JOIN shape_profiles USING (shape_id)
    UNION ALL
    SELECT service_date, gps_id,
        if(count(trip_num) = 0, -1,
            coalesce(arg_max(trip_num, (last_idx, trip_num)) FILTER (last_idx < idx), 1)),
        bus_code, ping_time, NULL, NULL, NULL, if(count(trip_num) = 0, -1, -3)
    FROM track_pings
    ANTI JOIN inside USING (service_date, gps_id)
    LEFT JOIN trip_segments USING (service_date, bus_code)
    GROUP BY service_date, gps_id, bus_code, ping_time
)
SELECT *, ['NO_PROBLEM', 'NO_SHAPE', 'TRIP_PROBLEM', 'OUTLIER_POINT'][1 - problem_code] AS problem
FROM coded
