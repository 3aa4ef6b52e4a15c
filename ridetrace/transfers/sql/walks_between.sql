-- uses: bus_changes
SELECT service_date, request_id, itinerary_id, first_leg_id,
    sum(seconds_between(sch_start, sch_end))::bigint AS planned_walk_s,
    sum(seconds_between(obs_start, obs_end))::bigint AS observed_walk_s
FROM bus_changes
JOIN (SELECT DISTINCT * FROM matched_legs WHERE leg_mode = 'WALK')
    USING (service_date, request_id, itinerary_id)
WHERE leg_id BETWEEN a.leg_id AND b.leg_id
GROUP BY ALL
