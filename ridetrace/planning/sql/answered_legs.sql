-- uses: good_answers
WITH itineraries AS (
    SELECT service_date, request_id, fetched_at, plan_ms,
        json_extract(unnest(items), '$.legs[*]') AS legs,
        generate_subscripts(items, 1)::int AS itinerary_id
    FROM (
        SELECT *, json_extract(body, '$.plan.itineraries[*]') AS items,
            try_cast(body ->> '$.plan.date' AS bigint) AS plan_ms
        FROM good_answers
    )
), legs AS (
    SELECT * EXCLUDE (legs), unnest(legs) AS leg, generate_subscripts(legs, 1)::int AS leg_id
    FROM itineraries
)
SELECT service_date, request_id, itinerary_id, leg_id, epoch_ms(plan_ms)::date AS plan_date,
    epoch_ms(try_cast(leg ->> 'startTime' AS bigint)) AS start_utc,
    epoch_ms(try_cast(leg ->> 'endTime' AS bigint)) AS end_utc,
    leg ->> 'mode' AS leg_mode, nullif(leg ->> 'route', '') AS route,
    if(leg_mode = 'BUS', try_cast(split_part(leg ->> '$.from.stopId', ':', 2) AS bigint), NULL)
        AS from_stop_id,
    if(leg_mode = 'BUS', try_cast(split_part(leg ->> '$.to.stopId', ':', 2) AS bigint), NULL)
        AS to_stop_id,
    date_diff('millisecond', start_utc, end_utc) / 60000 AS duration_mins, fetched_at
FROM legs
