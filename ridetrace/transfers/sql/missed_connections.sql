-- uses: bus_changes, walks_between
SELECT service_date, request_id, itinerary_id, first_leg_id, a.route AS first_route,
    b.route AS second_route,
    seconds_between(a.sch_end, b.sch_start) - coalesce(planned_walk_s, 0) AS slack_s,
    seconds_between(a.sch_end, a.obs_end) AS arrival_delay_s,
    seconds_between(b.sch_start, b.obs_start) AS lost_s
FROM bus_changes
LEFT JOIN walks_between USING (service_date, request_id, itinerary_id, first_leg_id)
WHERE slack_s >= 0 AND arrival_delay_s > slack_s
