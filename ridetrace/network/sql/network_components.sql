-- uses: daily_feeds
WITH RECURSIVE calls AS (
    SELECT DISTINCT service_date, stop_id, bus_code, trip_num
    FROM stop_events
    WHERE event_time IS NOT NULL
), served AS (
    SELECT DISTINCT service_date, stop_id, parent_station
    FROM calls
    LEFT JOIN daily_feeds USING (service_date)
    LEFT JOIN bus_stops USING (feed_id, stop_id)
), links AS (
    SELECT service_date, a.stop_id, b.stop_id AS other
    FROM calls a JOIN calls b USING (service_date, bus_code, trip_num)
    UNION
    SELECT service_date, a.stop_id, b.stop_id
    FROM served a JOIN served b USING (service_date, parent_station)
), reached AS (
    SELECT service_date, stop_id, stop_id AS root FROM served
    UNION
    SELECT service_date, other, root
    FROM reached JOIN links USING (service_date, stop_id)
    WHERE root < other
)
SELECT service_date, stop_id, min(root) AS component_id,
    count(*) OVER (PARTITION BY service_date, min(root)) AS component_stops
FROM reached
GROUP BY service_date, stop_id
