-- uses: transfer_times
SELECT service_date, request_id, itinerary_id, first_leg_id,
    row_number() OVER (PARTITION BY service_date ORDER BY request_id, itinerary_id, first_leg_id)
        AS row_num,
    first_boarding, second_boarding, transfer_s
FROM transfer_times
QUALIFY row_num % 2 = 1
