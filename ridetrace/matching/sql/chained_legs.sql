-- uses: local_legs
WITH RECURSIVE legs AS (
    SELECT *, row_number() OVER (journey ORDER BY leg_id) AS place, count(*) OVER journey AS legs,
        to_minutes(round_even(duration_mins, 0)::bigint) AS walk
    FROM local_legs
    WINDOW journey AS (PARTITION BY service_date, request_id, itinerary_id)
), chain AS (
    SELECT service_date, request_id, itinerary_id, 0::bigint AS place,
        sch_start::date::timestamp AS clock,
        NULL::struct(obs_start timestamp, obs_end timestamp, bus_code varchar, trip_num int) AS ride
    FROM legs
    WHERE place = 1
    UNION ALL
    SELECT service_date, request_id, itinerary_id, place,
        coalesce(ride.obs_end, if(place = 1, clock, clock + walk)), ride
    FROM (
        SELECT service_date, request_id, itinerary_id, legs.place, leg_mode, clock, walk,
            min({obs_start: obs_start, obs_end: obs_end, bus_code: bus_code, trip_num: trip_num})
                FILTER (obs_start > clock) AS ride
        FROM chain
        JOIN legs USING (service_date, request_id, itinerary_id)
        LEFT JOIN offered USING (service_date, request_id, itinerary_id, leg_id)
        WHERE legs.place = chain.place + 1
        GROUP BY ALL
    )
    WHERE leg_mode = 'WALK' OR ride IS NOT NULL
), timed AS (
    SELECT *,
        if(place = 1 AND leg_mode = 'WALK', lead(ride.obs_start) OVER (journey ORDER BY place),
            clock) AS ended
    FROM legs JOIN chain USING (service_date, request_id, itinerary_id, place)
    WINDOW journey AS (PARTITION BY service_date, request_id, itinerary_id)
    QUALIFY count(*) OVER journey = legs
)
SELECT service_date, request_id, itinerary_id, leg_id, leg_mode, route, from_stop_id, to_stop_id,
    sch_start, sch_end, ride.bus_code AS bus_code, ride.trip_num AS trip_num,
    coalesce(ride.obs_start, ended - walk) AS obs_start, ended AS obs_end,
    abs(seconds_between(sch_start, ride.obs_start)) AS start_diff_s,
    abs(seconds_between(sch_end, ride.obs_end)) AS end_diff_s
FROM timed
