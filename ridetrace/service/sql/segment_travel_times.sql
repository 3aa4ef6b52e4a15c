-- uses: hops
SELECT from_stop_id, to_stop_id, hour(event_time)::int AS hour_of_day, count(*) AS hops,
    avg(hop_s) AS mean_s, quantile_cont(hop_s, 0.5) AS median_s, quantile_cont(hop_s, 0.9) AS p90_s,
    3.6 * sum(hop_m) / sum(hop_s) AS speed_kmh
FROM hops
GROUP BY ALL
