WITH RECURSIVE refined AS (
    SELECT DISTINCT lat1, lon1, lat2, lon2, 0 AS step, radians(lon2 - lon1) AS lam, 0::double AS km
    FROM point_pairs
    UNION ALL
    SELECT lat1, lon1, lat2, lon2, step + 1, better_lam, length_km
    FROM (
        SELECT *, 1 / 298.257223563::double AS f,
            atan((1 - f) * tan(radians(lat1))) AS u1, atan((1 - f) * tan(radians(lat2))) AS u2,
            sqrt(pow(cos(u2) * sin(lam), 2)
                + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS s,
            sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS c,
            if(s = 0, 0, cos(u1) * cos(u2) * sin(lam) / s) AS sa, 1 - sa * sa AS ca,
            if(ca = 0, 0, c - 2 * sin(u1) * sin(u2) / ca) AS m,
            f / 16 * ca * (4 + f * (4 - 3 * ca)) AS k,
            radians(lon2 - lon1) + (1 - k) * f * sa
                * (atan2(s, c) + k * s * (m + k * c * (2 * m * m - 1))) AS better_lam,
            sqrt(1 + ca * (pow(1 - f, -2) - 1)) AS root, (root - 1) / (root + 1) AS k1,
            (1 + k1 * k1 / 4) / (1 - k1) AS a, k1 * (1 - 3 * k1 * k1 / 8) AS b,
            6378.137 * (1 - f) * a * (atan2(s, c) - b * s * (m + b / 4 * (c * (2 * m * m - 1)
                - b / 6 * m * (4 * s * s - 3) * (4 * m * m - 3)))) AS length_km
        FROM refined
        WHERE step < 12
    )
)
SELECT lat1, lon1, lat2, lon2, round(km, 5) AS km FROM refined WHERE step = 12
