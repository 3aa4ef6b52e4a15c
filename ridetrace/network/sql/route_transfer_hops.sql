WITH RECURSIVE served AS (
    SELECT DISTINCT route, stop_id, parent_station
    FROM shape_stops JOIN shape_points USING (shape_id, seq) LEFT JOIN bus_stops USING (stop_id)
), meetings AS (
    SELECT a.route AS from_route, b.route AS to_route FROM served a JOIN served b USING (stop_id)
    UNION
    SELECT a.route, b.route FROM served a JOIN served b USING (parent_station)
), chains AS (
    SELECT *, 1 AS transfers FROM meetings
    UNION
    SELECT c.from_route, m.to_route, transfers + 1
    FROM chains c JOIN meetings m ON m.from_route = c.to_route
    WHERE transfers < (SELECT count(DISTINCT route) FROM served)
)
SELECT from_route, to_route, min(transfers) AS transfers
FROM chains
WHERE from_route <> to_route
GROUP BY ALL
