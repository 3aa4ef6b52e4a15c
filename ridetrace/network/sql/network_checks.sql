WITH listed AS (
    SELECT feed_id, shape_id, seq, max(stop_id) AS stop_id, count(DISTINCT stop_id) AS listed_stops
    FROM shape_stops, feed_versions
    WHERE seq IS NOT NULL
    GROUP BY ALL
)
SELECT listed.*, route, nullif(stop_name, '') AS stop_name,
    CASE
        WHEN route IS NULL THEN 'no_vertex'
        WHEN s.stop_id IS NULL THEN 'unknown_stop'
        WHEN stop_lat IS NULL OR stop_lon IS NULL THEN 'unlocated'
        ELSE 'ok'
    END AS status,
    haversine_m(stop_lat, stop_lon, lat, lon) AS offset_m
FROM listed
LEFT JOIN shape_points USING (shape_id, seq)
LEFT JOIN bus_stops s USING (feed_id, stop_id)
