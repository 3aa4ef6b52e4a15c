-- uses: terminal_visits
WITH RECURSIVE lists AS (
    SELECT service_date, bus_code, shape_id,
        list(idx ORDER BY idx) FILTER (kind = 'START') AS starts,
        list(idx ORDER BY idx) FILTER (kind = 'END') AS ends
    FROM terminal_visits
    GROUP BY ALL
), pairing AS (
    SELECT *, 0 AS step, NULL::int AS paired, []::struct(a int, b int, bad boolean)[] AS trips
    FROM lists
    WHERE starts IS NOT NULL AND ends IS NOT NULL
    UNION ALL
    SELECT service_date, bus_code, shape_id, starts, if(fresh, ahead[2:], ends), step + 1,
        if(fresh, coalesce(ahead[1], paired), paired),
        if(fresh,
            trips
                || [{a: paired, b: x, bad: true} FOR x IN ends IF x <= s AND step > 0]
                || [{a: s, b: e, bad: false} FOR e IN ahead[1:1]],
            trips[:len(trips) - 1]
                || [{a: trips[-1].a, b: s, bad: true}, {a: s + 1, b: trips[-1].b, bad: false}])
    FROM (
        SELECT *, step = 0 OR s > paired AS fresh, [e FOR e IN ends IF e > s] AS ahead
        FROM (SELECT *, starts[step + 1] AS s FROM pairing)
        WHERE s IS NOT NULL AND len(ends) > 0
    )
), finished AS (
    SELECT service_date, bus_code, shape_id, arg_max(trips, step) AS trips
    FROM pairing
    GROUP BY ALL
    UNION ALL
    SELECT service_date, bus_code, shape_id,
        [{a: v[i] + (i > 1)::int, b: v[i + 1], bad: false} FOR i IN range(1, len(v))]
    FROM (SELECT *, coalesce(starts, ends) AS v FROM lists WHERE starts IS NULL OR ends IS NULL)
)
SELECT service_date, bus_code, shape_id, trip_num::int AS trip_num,
    trip.a AS first_idx, trip.b AS last_idx, trip.bad AS is_problem
FROM (SELECT *, unnest(trips) AS trip, generate_subscripts(trips, 1) AS trip_num FROM finished)
