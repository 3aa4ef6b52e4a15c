-- uses: itinerary_features
WITH measured AS (
    SELECT
        unnest(['sch_duration_mins', 'obs_duration_mins', 'start_diff_s', 'next_start_diff_s',
            'origin_km', 'next_origin_km']) AS feature,
        unnest([sch_duration_mins, obs_duration_mins, start_diff_s, next_start_diff_s,
            origin_km, next_origin_km]) AS x
    FROM itinerary_features
)
SELECT feature, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS max
FROM measured
WHERE x IS NOT NULL
GROUP BY feature
