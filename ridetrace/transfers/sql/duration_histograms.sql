-- uses: measured_seconds
WITH bins AS (
    SELECT measure, if(min(seconds) = max(seconds), 30, 0) AS pad, min(seconds) - pad AS low,
        max(seconds) + pad - low AS width, unnest(range(10)) AS bin
    FROM measured_seconds
    GROUP BY measure
)
SELECT measure, (bin + 1)::int AS bin_num, (low + width * bin / 10) / 60 AS lower_mins,
    (low + width * (bin + 1) / 10) / 60 AS upper_mins,
    count(*) FILTER (10 * (seconds - low) >= width * bin
        AND (bin = 9 OR 10 * (seconds - low) < width * (bin + 1))) AS frequency
FROM bins JOIN measured_seconds USING (measure)
GROUP BY ALL
