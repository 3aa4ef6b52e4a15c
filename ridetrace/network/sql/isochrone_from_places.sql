-- uses: noon_stops, noon_rides
WITH walks AS (
    SELECT place_id, stop_id,
        ceil(haversine_m(lat, lon, stop_lat, stop_lon) / 1.33)::bigint AS travel_s
    FROM places JOIN noon_stops ON haversine_m(lat, lon, stop_lat, stop_lon) <= 1600
), one_ride AS (
    SELECT DISTINCT place_id, to_stop_id AS stop_id, to_hub AS hub, arrives_s AS travel_s
    FROM walks JOIN noon_rides ON from_stop_id = stop_id AND leaves_s >= travel_s
    WHERE arrives_s <= 4200
), ways AS (
    SELECT place_id, stop_id, travel_s, 0 AS rides FROM walks
    UNION
    SELECT place_id, stop_id, travel_s, 1 FROM one_ride
    UNION
    SELECT place_id, to_stop_id, arrives_s, 2
    FROM one_ride JOIN noon_rides ON from_hub = hub AND leaves_s >= travel_s + 60
)
SELECT *, CASE WHEN travel_s <= 1800 THEN 30 WHEN travel_s <= 3600 THEN 60 ELSE 70 END AS band_mins
FROM ways
WHERE travel_s <= 4200
QUALIFY row_number() OVER (PARTITION BY place_id, stop_id ORDER BY travel_s, rides) = 1
