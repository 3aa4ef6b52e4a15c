SELECT DISTINCT *, o_boarding_id AS boarding_id, o_boarding_id AS request_id,
    normal_route(o_route) AS tap_route, regexp_full_match(o_bus_code, '[0-9]+') AS at_turnstile
FROM boardings
