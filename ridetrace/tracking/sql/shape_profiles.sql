WITH steps AS (
    SELECT *, lag(lat) OVER along AS last_lat, lag(lon) OVER along AS last_lon
    FROM shape_points
    WINDOW along AS (PARTITION BY shape_id ORDER BY seq)
), shapes AS (
    SELECT shape_id, arg_min(route, seq) AS route, count(*) AS vertices,
        arg_max(dist_m, seq) AS length_m,
        arg_min(lat, seq) AS start_lat, arg_min(lon, seq) AS start_lon,
        arg_max(lat, seq) AS end_lat, arg_max(lon, seq) AS end_lon,
        coalesce(max(haversine_m(last_lat, last_lon, lat, lon)), 0) AS max_gap_m
    FROM steps
    GROUP BY shape_id
)
SELECT *, haversine_m(start_lat, start_lon, end_lat, end_lon) <= max_gap_m AS is_loop,
    trunc(length_m / (vertices * 0.09::double))::int AS threshold_m
FROM shapes
