SELECT service_date, request_id, itinerary_id, leg_id AS first_leg_id, leg AS a,
    lead(leg) OVER (PARTITION BY service_date, request_id, itinerary_id ORDER BY leg_id) AS b,
    seconds_between(obs_start, b['obs_start']) AS transfer_s
FROM (SELECT DISTINCT * FROM matched_legs WHERE leg_mode = 'BUS') leg
QUALIFY b IS NOT NULL
