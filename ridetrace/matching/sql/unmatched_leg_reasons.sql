-- uses: local_legs, passages, banded_candidates
SELECT l.service_date, request_id, itinerary_id, leg_id, l.route,
    CASE
        WHEN l.route IS NULL OR from_stop_id IS NULL OR to_stop_id IS NULL THEN 'incomplete_leg'
        WHEN count(event_time) = 0 THEN 'no_bus_at_stop'
        WHEN min(abs(seconds_between(sch_start, event_time))) >= 5400 THEN 'outside_band'
        ELSE 'no_arrival'
    END AS reason
FROM local_legs l
ANTI JOIN banded_candidates USING (service_date, request_id, itinerary_id, leg_id)
LEFT JOIN passages p
    ON p.service_date = l.service_date AND p.route = l.route AND p.stop_id = from_stop_id
WHERE leg_mode = 'BUS'
GROUP BY l.service_date, request_id, itinerary_id, leg_id, l.route, from_stop_id, to_stop_id
