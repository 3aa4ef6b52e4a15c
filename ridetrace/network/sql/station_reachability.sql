-- uses: noon_stops, noon_rides
WITH RECURSIVE best AS (
    SELECT parent_station AS station_id, to_stop_id AS stop_id, to_hub AS hub,
        min(arrives_s) AS travel_s, 1 AS rides
    FROM noon_stops JOIN noon_rides ON from_stop_id = noon_stops.stop_id
    WHERE parent_station IS NOT NULL
    GROUP BY ALL
    UNION
    SELECT station_id, to_stop_id, to_hub, min(arrives_s), rides + 1
    FROM best JOIN noon_rides ON from_hub = hub AND leaves_s >= travel_s + 60
    GROUP BY ALL
), ways AS (
    SELECT station_id, stop_id, travel_s, rides FROM best
    UNION ALL
    SELECT parent_station, stop_id, 0, 0 FROM noon_stops WHERE parent_station IS NOT NULL
)
SELECT *, list_min([mins FOR mins IN [30, 60, 70] IF travel_s <= 60 * mins]) AS band_mins
FROM ways
QUALIFY row_number() OVER (PARTITION BY station_id, stop_id ORDER BY travel_s, rides) = 1
