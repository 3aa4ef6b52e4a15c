-- uses: stop_steps as point_pairs, geodesics
SELECT shape_id, seq, stop_id, next_stop_id, along_m, km AS geodesic_km,
    sqrt(pow(lat2 - lat1, 2) + pow(lon2 - lon1, 2)) AS planar_deg
FROM stop_steps LEFT JOIN geodesics USING (lat1, lon1, lat2, lon2)
