WITH calls AS (
    SELECT service_date, bus_code, trip_num, shape_id, shape_seq, min(stop_id) AS stop_id,
        min(dist_m) AS dist_m, min(event_time) AS event_time
    FROM stop_events
    WHERE bus_code IS NOT NULL AND trip_num IS NOT NULL AND event_time IS NOT NULL
    GROUP BY service_date, bus_code, trip_num, shape_id, shape_seq
)
SELECT shape_id, event_time, stop_id AS from_stop_id, lead(stop_id) OVER along AS to_stop_id,
    date_diff('second', event_time, lead(event_time) OVER along) AS hop_s,
    lead(dist_m) OVER along - dist_m AS hop_m
FROM calls
WINDOW along AS (PARTITION BY service_date, bus_code, trip_num, shape_id ORDER BY shape_seq)
QUALIFY hop_s > 0
