-- uses: shape_profiles
WITH snapped AS (
    SELECT service_date, gps_id,
        min({metres: haversine_m(latitude, longitude, lat, lon), shape_id: shape_id,
            reversed_seq: -seq, dist_m: dist_m}) AS nearest
    FROM gps_pings JOIN shape_points ON line_code = route
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
)
SELECT service_date, gps_id, shape_id, -nearest.reversed_seq AS shape_seq, nearest.dist_m AS dist_m,
    nearest.metres AS snap_m, snap_m > threshold_m AS off_route
FROM snapped JOIN shape_profiles ON shape_id = nearest.shape_id
