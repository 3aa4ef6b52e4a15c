WITH present AS (
    SELECT 'gps_pings' AS dataset, service_date FROM gps_pings
    UNION ALL SELECT 'stop_events', service_date FROM stop_events
    UNION ALL SELECT 'boardings', service_date FROM boardings
    UNION ALL SELECT 'plan_responses', service_date FROM plan_responses
    UNION ALL SELECT 'planned_legs', service_date FROM planned_legs
    UNION ALL SELECT 'matched_legs', service_date FROM matched_legs
), expected AS (
    SELECT service_date, unnest([
        'gps_pings', 'stop_events', 'boardings', 'plan_responses', 'planned_legs', 'matched_legs'
    ]) AS dataset
    FROM (
        SELECT unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::date
            AS service_date
        FROM present
    )
)
SELECT dataset, service_date, count(present.dataset) AS row_count, row_count = 0 AS is_empty,
    isodow(service_date) = 7 AS is_sunday,
    count(*) FILTER (is_empty) OVER (PARTITION BY dataset) AS empty_days
FROM expected LEFT JOIN present USING (dataset, service_date)
GROUP BY dataset, service_date
