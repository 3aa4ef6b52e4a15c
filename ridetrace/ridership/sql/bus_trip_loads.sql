-- uses: tap_itinerary_legs, infer_destinations
WITH rides AS (
    SELECT *
    FROM tap_itinerary_legs
    SEMI JOIN infer_destinations USING (service_date, boarding_id, itinerary_id)
    WHERE leg_mode = 'BUS'
), loads AS (
    SELECT *, (
        SELECT count(*) FROM rides b
        WHERE b.service_date = a.service_date AND b.route = a.route AND b.bus_code = a.bus_code
            AND b.trip_num = a.trip_num AND b.obs_start <= a.obs_start AND a.obs_start < b.obs_end
    ) AS on_board
    FROM rides a
)
SELECT service_date, route, bus_code, trip_num, count(*) AS rides,
    sum(seconds_between(obs_start, obs_end) / 60) AS rider_mins, max(on_board) AS peak_load,
    first(obs_start ORDER BY on_board DESC, obs_start) AS peak_time
FROM loads
GROUP BY ALL
