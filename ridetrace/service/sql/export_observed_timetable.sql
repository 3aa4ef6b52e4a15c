-- uses: daily_feeds
WITH RECURSIVE calls AS (
    SELECT {service_date: service_date, bus_code: bus_code, trip_num: trip_num, shape_id: shape_id} AS run,
        shape_seq, min(stop_id) AS stop_id, min(normal_route(route)) AS route,
        min(seconds_between(service_date::timestamp, event_time)) AS s
    FROM stop_events JOIN daily_feeds USING (service_date) JOIN bus_stops USING (stop_id, feed_id)
    WHERE bus_code IS NOT NULL AND trip_num IS NOT NULL AND event_time >= service_date
        AND stop_lat + stop_lon IS NOT NULL
    GROUP BY ALL
), chains AS (
    -- Each call, with every length of an ordered set that can begin there.
    SELECT run, shape_seq, s, 1 AS length FROM calls
    UNION
    SELECT run, calls.shape_seq, calls.s, length + 1
    FROM chains JOIN calls USING (run)
    WHERE calls.shape_seq < chains.shape_seq AND calls.s <= chains.s
), trusted AS (
    SELECT run, arg_min(shape_seq, (-length, shape_seq)) AS shape_seq,
        arg_min(s, (-length, shape_seq)) AS s, max(length) AS length
    FROM chains GROUP BY run HAVING max(length) > 1
    UNION ALL
    SELECT run, min(chains.shape_seq), arg_min(chains.s, chains.shape_seq), min(chains.length)
    FROM trusted JOIN chains USING (run)
    WHERE chains.length = trusted.length - 1
        AND chains.shape_seq > trusted.shape_seq AND chains.s >= trusted.s
    GROUP BY run
), spans AS (
    SELECT run, min(shape_seq) AS first_seq, max(shape_seq) AS last_seq FROM trusted GROUP BY run
), routes AS (
    SELECT run, min(route) AS route_id FROM calls GROUP BY run
)
SELECT unnest(run), (row_number() OVER (PARTITION BY run ORDER BY shape_seq))::int AS stop_sequence,
    concat_ws(':', url_encode(run['bus_code']), run['trip_num'], url_encode(run['shape_id'])) AS trip_id,
    route_id, shape_seq, stop_id,
    printf('%02d:%02d:%02d', trusted.s // 3600, trusted.s // 60 % 60, trusted.s % 60) AS arrival_time
FROM calls JOIN spans USING (run) JOIN routes USING (run) LEFT JOIN trusted USING (run, shape_seq)
WHERE shape_seq BETWEEN first_seq AND last_seq
