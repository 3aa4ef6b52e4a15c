-- uses: taps, first_bus_legs
SELECT t.service_date, boarding_id, count(itinerary_id) OVER tap AS itineraries, l.request_id,
    itinerary_id, abs(seconds_between(sch_start, o_boarding_time)) AS gap_s
FROM taps t
LEFT JOIN first_bus_legs l
    ON l.service_date = t.service_date AND route = tap_route AND from_stop_id = o_stop_id
WINDOW tap AS (PARTITION BY t.service_date, boarding_id)
QUALIFY row_number() OVER (tap ORDER BY gap_s, l.request_id, itinerary_id) = 1
