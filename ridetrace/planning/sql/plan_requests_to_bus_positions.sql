WITH observed AS (
    SELECT DISTINCT service_date, event_time, stop_id, shape_lat, shape_lon, gps_lat, gps_lon
    FROM stop_events
    WHERE event_time IS NOT NULL AND gps_lat IS NOT NULL AND gps_lon IS NOT NULL
        AND isodow(service_date) <> 7
)
SELECT service_date,
    row_number() OVER (
        PARTITION BY service_date
        ORDER BY event_time, stop_id, shape_lat, shape_lon, gps_lat, gps_lon) AS request_id,
    stop_id, event_time - INTERVAL 120 SECOND AS depart_time,
    printf('routers/default/plan?fromPlace=%.6f,%.6f&toPlace=%.6f,%.6f&mode=TRANSIT,WALK',
        shape_lat, shape_lon, gps_lat, gps_lon)
        || strftime(depart_time, '&date=%Y-%m-%d&time=%H:%M:%S')
        || '&numItineraries=500&maxWalkingDistance=1000' AS url
FROM observed
