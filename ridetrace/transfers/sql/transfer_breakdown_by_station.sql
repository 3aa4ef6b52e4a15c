-- uses: bus_changes, walks_between, daily_feeds
SELECT coalesce(parent_station, b.from_stop_id) AS station_id, transfer_s > 4200 AS is_late,
    count(*) AS transfers, avg(seconds_between(a.obs_start, a.obs_end)) AS mean_ride_s,
    avg(coalesce(observed_walk_s, 0)) AS mean_walk_s,
    avg(transfer_s) - mean_ride_s - mean_walk_s AS mean_wait_s
FROM bus_changes
LEFT JOIN walks_between USING (service_date, request_id, itinerary_id, first_leg_id)
LEFT JOIN daily_feeds d USING (service_date)
LEFT JOIN bus_stops s ON s.feed_id = d.feed_id AND s.stop_id = b.from_stop_id
WHERE transfer_s > 605 AND a.obs_end IS NOT NULL AND b.from_stop_id IS NOT NULL
GROUP BY station_id, is_late
