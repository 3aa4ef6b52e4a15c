-- uses: departures
SELECT service_date, date_trunc('hour', moment) AS hour_start, count(DISTINCT bus_code) AS buses,
    count(DISTINCT o_boarding_id) AS taps, count(delay_s) AS departures,
    taps / nullif(buses, 0) AS taps_per_bus, avg(delay_s) AS mean_delay_s
FROM (
    SELECT service_date, event_time AS moment, bus_code FROM stop_events
    UNION ALL BY NAME
    SELECT service_date, o_boarding_time AS moment, o_boarding_id FROM boardings
    UNION ALL BY NAME
    SELECT service_date, sch_start AS moment, delay_s FROM departures
)
WHERE moment IS NOT NULL
GROUP BY service_date, hour_start
