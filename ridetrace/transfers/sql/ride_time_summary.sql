-- uses: ride_seconds
SELECT if(grouping(route) = 1, 'all', 'route') AS scope, route, count(*) AS rides,
    avg(mins) AS mean_mins, stddev_samp(mins) AS stddev_mins, min(mins) AS min_mins,
    quantile_cont(mins, 0.25) AS q1_mins, quantile_cont(mins, 0.5) AS median_mins,
    quantile_cont(mins, 0.75) AS q3_mins, max(mins) AS max_mins
FROM (SELECT route, seconds / 60 AS mins FROM ride_seconds)
GROUP BY ROLLUP (route)
