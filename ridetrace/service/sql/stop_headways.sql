WITH followed AS (
    SELECT *, lead(bus_code) OVER in_turn AS next_bus_code,
        date_diff('second', event_time, lead(event_time) OVER in_turn) AS headway_s
    FROM (SELECT DISTINCT service_date, shape_id, shape_seq, bus_code, event_time FROM stop_events)
    WHERE bus_code IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_turn AS (PARTITION BY service_date, shape_id, shape_seq ORDER BY event_time, bus_code)
)
SELECT *, (next_bus_code <> bus_code AND 4 * headway_s
    < quantile_cont(headway_s, 0.5) OVER (PARTITION BY service_date, shape_id, shape_seq)) IS TRUE
    AS is_bunched
FROM followed
