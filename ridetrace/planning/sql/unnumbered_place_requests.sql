WITH timed AS (SELECT * FROM stop_events WHERE event_time IS NOT NULL AND isodow(service_date) <> 7)
SELECT DISTINCT service_date, place_id,
    printf('routers/default/plan?fromPlace=%.6f,%.6f&toPlace=%.6f,%.6f&mode=TRANSIT,WALK',
        shape_lat, shape_lon, lat, lon)
        || strftime(event_time - INTERVAL 120 SECOND, '&date=%Y-%m-%d&time=%H:%M:%S')
        || '&numItineraries=500&maxWalkingDistance=1000' AS url,
    stop_id, event_time - INTERVAL 120 SECOND AS depart_time
FROM timed, places
WHERE stop_id = (
    SELECT stop_id FROM timed GROUP BY stop_id
    ORDER BY count(DISTINCT event_time) DESC, stop_id LIMIT 1)
