-- uses: bus_changes
SELECT coalesce(service_date::varchar, 'all') AS period, count(*) AS transfers,
    count(*) FILTER (transfer_s > 4200) AS late, transfers - late AS within_window,
    count(*) FILTER (transfer_s > 6000) AS outliers, 100 * late / nullif(transfers, 0) AS late_pct,
    avg(mins) AS mean_mins, stddev_samp(mins) AS stddev_mins, min(mins) AS min_mins,
    quantile_cont(mins, 0.25) AS q1_mins, quantile_cont(mins, 0.5) AS median_mins,
    quantile_cont(mins, 0.75) AS q3_mins, max(mins) AS max_mins
FROM (SELECT *, transfer_s / 60 AS mins FROM bus_changes WHERE transfer_s > 605)
GROUP BY ROLLUP (service_date)
