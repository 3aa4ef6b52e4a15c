-- uses: hops
WITH RECURSIVE edges AS (
    SELECT from_stop_id, to_stop_id, count(*) AS weight FROM hops GROUP BY ALL
), stops AS (
    SELECT stop_id, coalesce(sum(weight), 0)::bigint AS departures, count(*) OVER () AS n
    FROM (SELECT from_stop_id AS stop_id FROM edges UNION SELECT to_stop_id FROM edges)
    LEFT JOIN edges ON from_stop_id = stop_id
    GROUP BY stop_id
), scores AS (
    SELECT stop_id, departures, 1 / n AS score, 0 AS pass FROM stops
    UNION ALL
    SELECT stop_id, departures, 0.15 / n + 0.85 * (coalesce(inflow, 0) + stranded / n), pass + 1
    FROM stops
    LEFT JOIN (
        SELECT to_stop_id AS stop_id, sum(score * weight / departures) AS inflow
        FROM scores JOIN edges ON from_stop_id = stop_id
        GROUP BY ALL
    ) USING (stop_id)
    JOIN (SELECT pass, sum(if(departures = 0, score, 0)) AS stranded FROM scores GROUP BY pass)
        ON pass < 20
)
SELECT stop_id, departures, score FROM scores WHERE pass = 20
