-- uses: bus_changes
SELECT hour(a.obs_start)::int AS hour_of_day, count(*) AS transfers,
    count(*) FILTER (transfer_s > 4200) AS late, transfers - late AS within_window,
    100 * late / transfers AS late_pct,
    count(*) FILTER (transfer_s > 4200 AND seconds_between(a.sch_start, b.sch_start) > 4200)
        AS late_as_planned
FROM bus_changes
WHERE transfer_s > 605
GROUP BY hour_of_day
