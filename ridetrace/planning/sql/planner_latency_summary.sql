SELECT service_date, count(*) AS attempts, count(DISTINCT request_id) AS requests,
    count(latency_s) AS timed, avg(latency_s) AS mean_s, stddev_samp(latency_s) AS stddev_s,
    min(latency_s) AS min_s, quantile_cont(latency_s, 0.25) AS q1_s,
    quantile_cont(latency_s, 0.5) AS median_s, quantile_cont(latency_s, 0.75) AS q3_s,
    max(latency_s) AS max_s
FROM (SELECT DISTINCT * FROM plan_responses)
GROUP BY service_date
