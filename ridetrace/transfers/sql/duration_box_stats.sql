-- uses: measured_seconds
WITH boxes AS (
    SELECT measure, quantile_cont(seconds, [0.25, 0.5, 0.75]) AS q
    FROM measured_seconds
    GROUP BY measure
), fenced AS (
    SELECT *, seconds BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM measured_seconds JOIN boxes USING (measure)
)
SELECT measure, count(*) AS n, q[1] / 60 AS q1_mins, q[2] / 60 AS median_mins, q[3] / 60 AS q3_mins,
    min(seconds) FILTER (inside) / 60 AS low_whisker_mins,
    max(seconds) FILTER (inside) / 60 AS high_whisker_mins, count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY measure, q
