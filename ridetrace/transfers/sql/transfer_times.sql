-- uses: bus_changes
SELECT service_date, request_id, itinerary_id, first_leg_id, b.leg_id AS second_leg_id,
    a.route AS first_route, b.route AS second_route, a.obs_start AS first_boarding,
    b.obs_start AS second_boarding, transfer_s,
    CASE
        WHEN transfer_s > 6000 THEN 'outlier'
        WHEN transfer_s > 4200 THEN 'late'
        WHEN transfer_s > 605 THEN 'within'
        WHEN transfer_s IS NOT NULL THEN 'noise'
        ELSE 'unknown'
    END AS category
FROM bus_changes
