-- Krüger's series, with its coefficients for WGS-84 as numbers. The way back must end at the ping.
WITH zoned AS (
    SELECT *, least(floor(longitude / 6) + 31, 60)::int AS zone,
        radians(longitude - (6 * zone - 183)) AS off_centre,
        sinh(atanh(sin(radians(latitude)))
            - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(latitude)))) AS t,
        atan2(t, cos(off_centre)) AS y, atanh(sin(off_centre) / sqrt(1 + t * t)) AS x
    FROM gps_pings
    WHERE latitude BETWEEN -80 AND 84 AND longitude BETWEEN -180 AND 180
), terms (j, size) AS (
    VALUES (2, 8.377318206244698e-4), (4, 7.608527773572307e-7), (6, 1.197645503329453e-9),
        (8, 2.429170607201359e-12)
), projected AS (
    SELECT service_date, gps_id, zone, if(latitude < 0, 'S', 'N') AS hemisphere,
        500000 + 0.9996e0 * 6367449.145823415 * (x + sum(size * cos(j * y) * sinh(j * x))) AS easting_m,
        if(latitude < 0, 1e7, 0)
            + 0.9996e0 * 6367449.145823415 * (y + sum(size * sin(j * y) * cosh(j * x))) AS northing_m,
        latitude AS back_lat, longitude AS back_lon
    FROM zoned, terms
    GROUP BY service_date, gps_id, zone, latitude, longitude, x, y
)
SELECT service_date, gps_id, projected.* EXCLUDE (service_date, gps_id)
FROM gps_pings LEFT JOIN projected USING (service_date, gps_id)
