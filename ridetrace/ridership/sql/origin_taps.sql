SELECT DISTINCT service_date, o_boarding_id AS boarding_id, nullif(card_num, '') AS card_num,
    nullif(o_route, '') AS route, nullif(o_bus_code, '') AS bus_code, o_trip_num AS trip_num,
    o_stop_id AS stop_id, o_stop_lat AS stop_lat, o_stop_lon AS stop_lon,
    o_boarding_time AS boarding_time, o_gps_time AS gps_time,
    CASE regexp_full_match(bus_code, '[0-9]+')
        WHEN true THEN 'terminal' WHEN false THEN 'vehicle' ELSE 'unknown'
    END AS tap_kind,
    next_o_boarding_id IS NOT NULL AS has_next
FROM boardings
