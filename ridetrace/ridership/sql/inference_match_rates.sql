-- uses: taps, first_bus_legs, infer_destinations
SELECT service_date, count(*) AS taps, count(*) FILTER (NOT at_turnstile) AS vehicle_taps,
    count(*) FILTER (NOT at_turnstile AND EXISTS (
        SELECT 1 FROM planned_legs p
        WHERE p.service_date = t.service_date AND p.request_id = t.request_id)) AS planned,
    count(*) FILTER (NOT at_turnstile AND EXISTS (
        SELECT 1 FROM first_bus_legs l
        WHERE l.service_date = t.service_date AND l.request_id = t.request_id
            AND route = tap_route AND from_stop_id = o_stop_id)) AS matched,
    count(to_stop_id) AS inferred,
    if(planned = 0, 0, 100 * matched / planned) AS matched_pct,
    if(planned = 0, 0, 100 * inferred / planned) AS inferred_pct
FROM taps t
LEFT JOIN (SELECT service_date, boarding_id, to_stop_id FROM infer_destinations)
    USING (service_date, boarding_id)
GROUP BY service_date
