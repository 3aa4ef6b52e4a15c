-- uses: departures, terminal_layovers
WITH rested AS (
    SELECT d.*, first(layover_s ORDER BY start_time DESC, shape_id) AS layover_s
    FROM departures d JOIN terminal_layovers USING (service_date, bus_code, trip_num)
    WHERE obs_start BETWEEN start_time AND end_time
    GROUP BY ALL
)
SELECT least(layover_s // 300 * 5, 40)::int AS rest_mins, count(*) AS departures,
    avg(delay_s) AS mean_delay_s, quantile_cont(delay_s, 0.5) AS median_delay_s
FROM rested
WHERE layover_s >= 0
GROUP BY ALL
