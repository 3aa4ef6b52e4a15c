WITH gaps AS (
    SELECT *, date_diff('second', event_time,
        lead(event_time) OVER (PARTITION BY service_date, route, stop_id ORDER BY event_time)) AS s
    FROM (
        SELECT DISTINCT service_date, normal_route(route) AS route, stop_id, event_time
        FROM stop_events
        WHERE event_time IS NOT NULL
    )
)
SELECT service_date, route, stop_id, count(*) AS gaps, avg(s) AS mean_gap_s, max(s) AS max_gap_s,
    sum(s * s) / (2 * sum(s)) AS expected_wait_s
FROM gaps
WHERE s IS NOT NULL
GROUP BY ALL
