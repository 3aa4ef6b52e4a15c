SELECT *,
    (row_number() OVER (PARTITION BY service_date, bus_code ORDER BY ping_time, gps_id) - 1)::int
        AS idx
FROM gps_pings
WHERE bus_code IS NOT NULL AND ping_time IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL
