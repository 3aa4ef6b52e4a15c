-- uses: noon_stops
WITH calls AS (
    SELECT bus_code, trip_num, stop_id,
        coalesce('station ' || parent_station, 'stop ' || stop_id) AS hub,
        date_diff('second', TIMESTAMP '2019-05-13 12:00:00', event_time) AS s
    FROM stop_events LEFT JOIN noon_stops USING (stop_id)
    WHERE service_date = '2019-05-13' AND s >= 0
)
SELECT DISTINCT a.stop_id AS from_stop_id, a.hub AS from_hub, a.s AS leaves_s,
    b.stop_id AS to_stop_id, b.hub AS to_hub, b.s AS arrives_s
FROM calls a JOIN calls b USING (bus_code, trip_num)
WHERE b.s > a.s
