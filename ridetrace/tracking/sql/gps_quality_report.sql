-- uses: track_pings
WITH judged AS (
    SELECT service_date, gps_id, latitude = 0 AND longitude = 0 AS is_zero,
        min(gps_id) OVER (PARTITION BY service_date, bus_code, ping_time, latitude, longitude)
            < gps_id AS is_resent,
        max(ping_time) OVER (track ORDER BY gps_id) > ping_time AS is_late,
        date_diff('second', lag(ping_time) OVER (track ORDER BY idx), ping_time) AS gap_s
    FROM track_pings
    WINDOW track AS (PARTITION BY service_date, bus_code)
)
SELECT service_date, bus_code, count(*) AS pings, count(*) - count(is_zero) AS incomplete,
    count(*) FILTER (is_zero) AS zero_fixes, count(*) FILTER (is_resent) AS resent,
    count(*) FILTER (is_late) AS late, count(*) FILTER (gap_s > 600) AS outages,
    max(gap_s) AS longest_gap_s
FROM gps_pings LEFT JOIN judged USING (service_date, gps_id)
GROUP BY service_date, bus_code
