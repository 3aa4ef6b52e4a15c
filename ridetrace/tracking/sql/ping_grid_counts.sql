-- uses: track_pings
SELECT
    array_to_string([
        rpad(regexp_replace(printf('%.6f', x), '0{1,5}$', ''), if(x < 0, 6, 5), '*')
        FOR x IN [latitude, longitude]], '') AS cell,
    strftime(ping_time, '%H%M')[:3] AS slot,
    count(*) AS pings, count(DISTINCT bus_code) AS buses
FROM track_pings
GROUP BY cell, slot
