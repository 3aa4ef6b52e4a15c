-- uses: daily_feeds
SELECT DISTINCT service_date, o_boarding_id AS request_id,
    o_boarding_time - INTERVAL 120 SECOND AS depart_time, feed_id AS router,
    printf('routers/%s/plan?fromPlace=%.6f,%.6f&toPlace=%.6f,%.6f&mode=TRANSIT,WALK',
        feed_id, o_stop_lat, o_stop_lon, next_o_stop_lat, next_o_stop_lon)
        || strftime(depart_time, '&date=%Y-%m-%d&time=%H:%M:%S')
        || '&numItineraries=10&maxWalkingDistance=1000' AS url
FROM boardings LEFT JOIN daily_feeds USING (service_date)
WHERE isodow(service_date) <> 7 AND o_stop_lat IS NOT NULL AND o_stop_lon IS NOT NULL
    AND next_o_stop_lat IS NOT NULL AND next_o_stop_lon IS NOT NULL
