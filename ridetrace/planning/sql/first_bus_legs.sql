-- uses: local_legs
SELECT * FROM local_legs
WHERE leg_mode = 'BUS'
QUALIFY leg_id = min(leg_id) OVER (PARTITION BY service_date, request_id, itinerary_id)
