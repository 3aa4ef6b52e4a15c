SELECT p.service_date, count(DISTINCT request_id) AS requests,
    count(DISTINCT o_boarding_id) AS with_tap,
    count(DISTINCT request_id) FILTER (plan_date <> o_boarding_time::date) AS mismatched,
    mismatched = 0 AS is_compatible
FROM planned_legs p
LEFT JOIN boardings b ON b.service_date = p.service_date AND o_boarding_id = request_id
GROUP BY p.service_date
