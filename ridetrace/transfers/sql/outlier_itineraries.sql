-- uses: bus_changes
SELECT service_date, request_id, itinerary_id, count(*) AS outliers, max(transfer_s) AS longest_s
FROM bus_changes
WHERE transfer_s > 6000
GROUP BY ALL
