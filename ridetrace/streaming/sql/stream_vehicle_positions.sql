-- uses: track_pings
SELECT bus_code, service_date, gps_id, ping_time, latitude, longitude, line_code,
    line_code IS DISTINCT FROM 'REC' AS in_service, count(*) OVER bus AS pings
FROM track_pings
WHERE NOT (latitude = 0 AND longitude = 0)
WINDOW bus AS (PARTITION BY bus_code)
QUALIFY row_number() OVER (bus ORDER BY ping_time DESC, service_date DESC, gps_id DESC) = 1
