WITH calls AS (
    SELECT service_date, bus_code, trip_num, shape_id, shape_seq, min(dist_m) AS d,
        epoch(min(event_time)) AS t
    FROM stop_events
    WHERE problem = 'NO_PROBLEM'
        AND bus_code IS NOT NULL AND trip_num IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), errors AS (
    SELECT shape_id, lag(t) OVER along - t + (lead(t) OVER along - lag(t) OVER along)
        * (d - lag(d) OVER along) / nullif(lead(d) OVER along - lag(d) OVER along, 0) AS error_s
    FROM calls
    WINDOW along AS (PARTITION BY service_date, bus_code, trip_num, shape_id ORDER BY shape_seq)
)
SELECT shape_id, count(*) AS tested, avg(abs(error_s)) AS mean_abs_error_s,
    sqrt(avg(pow(error_s, 2))) AS rmse_s, max(abs(error_s)) AS max_abs_error_s
FROM errors
WHERE error_s IS NOT NULL
GROUP BY shape_id
