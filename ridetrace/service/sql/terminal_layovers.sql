WITH runs AS (
    SELECT service_date, bus_code, trip_num, shape_id, min(event_time) AS start_time,
        max(event_time) AS end_time
    FROM stop_events
    WHERE bus_code IS NOT NULL AND trip_num IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), rested AS (
    SELECT *, date_diff('second', lag(end_time) OVER in_turn, start_time) AS layover_s
    FROM runs
    WINDOW in_turn AS (PARTITION BY service_date, bus_code ORDER BY start_time, trip_num, shape_id)
)
SELECT *, layover_s IS NOT NULL AND row_number() OVER (
    PARTITION BY service_date, bus_code
    ORDER BY layover_s DESC NULLS LAST, start_time, trip_num, shape_id) = 1 AS is_longest
FROM rested
