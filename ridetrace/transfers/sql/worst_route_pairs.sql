-- uses: transfer_times
WITH pairs AS (
    SELECT first_route, second_route, count(*) AS transfers,
        count(*) FILTER (transfer_s > 4200) AS late, 100 * late / transfers AS late_pct,
        max(transfer_s) AS max_s
    FROM transfer_times
    WHERE transfer_s > 605 AND first_route IS NOT NULL AND second_route IS NOT NULL
    GROUP BY first_route, second_route
    HAVING late > 0
)
SELECT (row_number() OVER (ORDER BY late DESC, transfers, first_route, second_route))::int
    AS pair_rank, *
FROM pairs
QUALIFY pair_rank <= 20
