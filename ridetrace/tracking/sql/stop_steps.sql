-- uses: stop_vertices
SELECT shape_id, seq, stop_id, lead(stop_id) OVER along AS next_stop_id,
    lead(dist_m) OVER along - dist_m AS along_m,
    lat AS lat1, lon AS lon1, lead(lat) OVER along AS lat2, lead(lon) OVER along AS lon2
FROM stop_vertices
WINDOW along AS (PARTITION BY shape_id ORDER BY seq)
