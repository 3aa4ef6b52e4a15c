-- uses: daily_feeds, plan_requests_from_taps
WITH RECURSIVE stops AS (
    SELECT * FROM bus_stops JOIN daily_feeds USING (feed_id)
    WHERE service_date IN (SELECT service_date FROM boardings)
), calls AS (
    SELECT DISTINCT service_date, bus_code, trip_num, stop_id, event_time,
        coalesce('station ' || parent_station, 'stop ' || stop_id) AS hub
    FROM stop_events LEFT JOIN stops USING (service_date, stop_id)
), all_rides AS MATERIALIZED (
    SELECT service_date, a.stop_id AS from_stop_id, a.hub AS from_hub, a.event_time AS leaves,
        b.stop_id AS to_stop_id, b.hub AS to_hub, b.event_time AS arrives
    FROM calls a JOIN calls b USING (service_date, bus_code, trip_num)
    WHERE b.event_time > a.event_time
), walks AS MATERIALIZED (
    SELECT DISTINCT request.service_date, request_id, stop_id, depart_time,
        haversine_m(o_stop_lat, o_stop_lon, stop_lat, stop_lon) AS from_tap_m,
        haversine_m(next_o_stop_lat, next_o_stop_lon, stop_lat, stop_lon) AS to_goal_m
    FROM plan_requests_from_taps request
    JOIN boardings tap ON (tap.service_date, o_boarding_id) = (request.service_date, request_id)
    JOIN stops ON stops.service_date = request.service_date
    WHERE least(from_tap_m, to_goal_m) <= 1000
), best AS (
    SELECT service_date, request_id, to_stop_id AS stop_id, to_hub AS hub,
        min(arrives) AS reached, 1 AS rides
    FROM walks JOIN all_rides USING (service_date)
    WHERE from_stop_id = walks.stop_id AND from_tap_m <= 1000
        AND leaves >= depart_time + to_seconds(ceil(from_tap_m / 1.33))
    GROUP BY ALL
    UNION
    SELECT service_date, request_id, to_stop_id, to_hub, min(arrives), rides + 1
    FROM best JOIN all_rides USING (service_date)
    WHERE from_hub = hub AND leaves >= reached + INTERVAL 60 SECOND
    GROUP BY ALL
)
SELECT service_date, request_id, rides, reached + to_seconds(ceil(to_goal_m / 1.33)) AS arrive_time
FROM best JOIN walks USING (service_date, request_id, stop_id)
WHERE to_goal_m <= 1000
QUALIFY row_number() OVER (PARTITION BY service_date, request_id ORDER BY arrive_time, rides) = 1
