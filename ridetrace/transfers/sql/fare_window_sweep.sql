-- uses: bus_changes
SELECT mins::int AS limit_mins, count(*) FILTER (transfer_s <= 60 * mins) AS covered,
    count(transfer_s) - covered AS missed,
    100 * missed / nullif(count(transfer_s), 0) AS missed_pct,
    covered - count(*) FILTER (transfer_s <= 4200) AS gained
FROM range(30, 121, 5) limits(mins) LEFT JOIN bus_changes ON transfer_s > 605
GROUP BY mins
