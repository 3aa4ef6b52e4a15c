-- uses: bus_changes
WITH sample AS (SELECT transfer_s // 60 AS x FROM bus_changes WHERE transfer_s > 605),
spread AS (
    SELECT min(x) AS low, max(x) - low AS r, stddev_samp(x) * pow(count(*), -0.2) AS h
    FROM sample
    HAVING r > 0
), curve AS (
    SELECT (i + 1)::int AS point_num, low - r / 2 + 2 * r * i / 999 AS mins,
        avg(exp(-0.5 * pow((low - r / 2 + 2 * r * i / 999 - x) / h, 2)) / h) / sqrt(2 * pi()) AS y
    FROM spread, range(1000) points(i), sample
    GROUP BY ALL
)
SELECT point_num, mins, if(y < 1e-12, 0, y) AS density FROM curve
