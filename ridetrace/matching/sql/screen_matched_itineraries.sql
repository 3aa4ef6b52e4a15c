WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY service_date, leg_id, leg_mode, route, bus_code, trip_num, from_stop_id,
            to_stop_id, sch_start, sch_end, obs_start, obs_end
        ORDER BY request_id, itinerary_id) AS nth
    FROM (SELECT DISTINCT * FROM matched_legs)
)
SELECT service_date, request_id, itinerary_id, count(*) AS legs, legs < 5 AS is_short,
    max(nth) > 1 AS is_repeat, legs = 5 AND NOT is_repeat AS is_kept
FROM copies
GROUP BY service_date, request_id, itinerary_id
