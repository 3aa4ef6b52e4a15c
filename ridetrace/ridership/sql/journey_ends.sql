-- uses: tap_journeys
SELECT from_stop_lat AS lat1, from_stop_lon AS lon1, o_stop_lat AS lat2, o_stop_lon AS lon2
FROM tap_journeys
UNION
SELECT to_stop_lat, to_stop_lon, next_o_stop_lat, next_o_stop_lon FROM tap_journeys
