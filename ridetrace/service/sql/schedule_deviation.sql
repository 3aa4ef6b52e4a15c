-- uses: departures
SELECT route, hour(sch_start)::int AS hour_of_day, count(*) AS departures,
    count(*) FILTER (delay_s < 0) AS early, avg(delay_s) AS mean_delay_s,
    avg(abs(delay_s)) AS mean_abs_s, quantile_cont(delay_s, 0.5) AS median_delay_s,
    quantile_cont(delay_s, 0.9) AS p90_delay_s
FROM departures
GROUP BY ALL
