-- uses: taps, tap_candidates as offered, chained_legs
SELECT l.* EXCLUDE (start_diff_s, end_diff_s) RENAME (request_id AS boarding_id), card_num
FROM chained_legs l
SEMI JOIN offered USING (service_date, request_id, itinerary_id)
JOIN taps USING (service_date, request_id)
