SELECT *
FROM shape_points
JOIN (SELECT shape_id, seq, max(stop_id) AS stop_id FROM shape_stops GROUP BY ALL)
    USING (shape_id, seq)
