-- uses: track_pings, trip_bounds, shape_choice
WITH RECURSIVE queue AS (
    SELECT *,
        row_number() OVER (PARTITION BY service_date, bus_code ORDER BY choice_order, trip_num)
            AS step
    FROM shape_choice JOIN trip_bounds USING (service_date, bus_code, shape_id)
), clipping AS (
    SELECT DISTINCT service_date, bus_code, 1::bigint AS step,
        []::struct(k int, shape varchar, a int, b int, bad boolean)[] AS kept
    FROM queue
    UNION ALL
    SELECT service_date, bus_code, step + 1,
        kept
            || if(raised > z + 1, [{k: trip_num, shape: NULL, a: z + 1, b: raised, bad: NULL}], [])
            || if(a < b, [{k: trip_num, shape: shape_id, a: a, b: b, bad: is_problem}], [])
    FROM (
        SELECT *, if(raised <= z + 1, z + 1, raised) AS a
        FROM (
            SELECT *,
                greatest(first_idx, ([s.b FOR s IN kept IF s.k = trip_num - 1])[-1] + 1) AS raised,
                least(last_idx, ([s.a FOR s IN kept IF s.k = trip_num + 1])[1]) AS b,
                ([s.b FOR s IN kept IF s.k = trip_num])[-1] AS z
            FROM clipping JOIN queue USING (service_date, bus_code, step)
        )
    )
), segments AS (
    SELECT service_date, bus_code, unnest(arg_max(kept, step)) AS s
    FROM clipping
    GROUP BY service_date, bus_code
)
SELECT t.service_date, t.bus_code, s.k AS trip_num, s.shape AS shape_id,
    s.a AS first_idx, s.b AS last_idx, f.ping_time AS start_time, l.ping_time AS end_time,
    s.bad AS is_problem
FROM segments t
JOIN track_pings f ON f.service_date = t.service_date AND f.bus_code = t.bus_code AND f.idx = s.a
JOIN track_pings l ON l.service_date = t.service_date AND l.bus_code = t.bus_code AND l.idx = s.b
WHERE s.shape IS NOT NULL
