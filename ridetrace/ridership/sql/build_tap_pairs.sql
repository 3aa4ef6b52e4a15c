-- uses: daily_feeds
WITH raw AS (
    SELECT DISTINCT service_date, o_boarding_id AS boarding_id, card_num, o_route, o_bus_code,
        o_boarding_time AS boarding_time, o_stop_id,
        regexp_full_match(o_bus_code, '[0-9]+') AS at_turnstile
    FROM boardings
), placed AS (
    SELECT raw.service_date, boarding_id, card_num, boarding_time,
        if(at_turnstile, o_stop_id, stop_id) AS stop_id, trip_num, event_time AS gps_time
    FROM raw
    LEFT JOIN stop_events e ON e.service_date = raw.service_date AND bus_code = o_bus_code
        AND normal_route(route) = normal_route(o_route) AND NOT at_turnstile
        AND abs(seconds_between(boarding_time, event_time)) <= 1800
    QUALIFY row_number() OVER (
        PARTITION BY raw.service_date, boarding_id
        ORDER BY abs(seconds_between(boarding_time, event_time)), event_time, e.stop_id,
            trip_num NULLS LAST) = 1
), ring AS (
    SELECT placed.*, stop_lat, stop_lon,
        row_number() OVER (card ORDER BY boarding_time, boarding_id) AS place,
        count(*) OVER card AS size
    FROM placed
    LEFT JOIN daily_feeds USING (service_date)
    LEFT JOIN bus_stops USING (feed_id, stop_id)
    WINDOW card AS (PARTITION BY service_date, card_num)
)
SELECT a.* EXCLUDE (place, size), b.boarding_id AS next_boarding_id,
    b.boarding_time AS next_boarding_time, b.gps_time AS next_gps_time,
    b.stop_lat AS next_stop_lat, b.stop_lon AS next_stop_lon
FROM ring a
LEFT JOIN ring b ON b.service_date = a.service_date AND b.card_num = a.card_num
    AND b.place = a.place % a.size + 1 AND b.place <> a.place
