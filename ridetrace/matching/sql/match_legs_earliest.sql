-- uses: banded_candidates as offered, chained_legs, daily_feeds
WITH repeats AS (
    SELECT * FROM chained_legs
    QUALIFY row_number() OVER (
        PARTITION BY service_date, leg_id, leg_mode, route, from_stop_id, to_stop_id, sch_start,
            sch_end, bus_code, trip_num, obs_start, obs_end
        ORDER BY request_id, itinerary_id) > 1
)
SELECT l.*, f.stop_lat AS from_stop_lat, f.stop_lon AS from_stop_lon,
    t.stop_lat AS to_stop_lat, t.stop_lon AS to_stop_lon
FROM chained_legs l
ANTI JOIN repeats USING (service_date, request_id, itinerary_id)
LEFT JOIN daily_feeds d USING (service_date)
LEFT JOIN bus_stops f ON f.feed_id = d.feed_id AND f.stop_id = from_stop_id
LEFT JOIN bus_stops t ON t.feed_id = d.feed_id AND t.stop_id = to_stop_id
