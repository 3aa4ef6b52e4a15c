-- uses: transfer_times
SELECT service_date, first_route, count(*) AS transfers,
    count(*) FILTER (transfer_s > 4200) AS late, 100 * late / transfers AS late_pct
FROM transfer_times
WHERE transfer_s > 605
GROUP BY service_date, first_route
