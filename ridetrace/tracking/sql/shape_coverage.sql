-- uses: trip_bounds, shape_profiles, shape_choice
SELECT service_date, bus_code, shape_id, route, count(*) AS trips,
    count(*) FILTER (is_problem) AS problem_trips, count(*) * min(length_m) AS coverage_m,
    bool_or(choice_order IS NOT NULL) AS is_chosen
FROM trip_bounds
JOIN shape_profiles USING (shape_id)
LEFT JOIN shape_choice USING (service_date, bus_code, shape_id)
GROUP BY service_date, bus_code, shape_id, route
