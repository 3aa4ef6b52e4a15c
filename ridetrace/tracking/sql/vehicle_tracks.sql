-- uses: track_pings, ping_steps, shape_profiles
WITH tracks AS (
    SELECT service_date, bus_code,
        arg_min(line_code, idx) FILTER (line_code <> 'REC') AS route,
        count(*) AS pings, count(*) FILTER (line_code = 'REC') AS idle_pings,
        min(ping_time) AS first_time, max(ping_time) AS last_time,
        coalesce(max(step_m), 0) AS max_step_m
    FROM track_pings JOIN ping_steps USING (service_date, gps_id, bus_code)
    GROUP BY service_date, bus_code
)
SELECT *, (SELECT count(*) FROM shape_profiles s WHERE s.route = tracks.route) AS candidate_shapes
FROM tracks
