-- uses: answered_legs
SELECT * EXCLUDE (fetched_at)
FROM answered_legs
SEMI JOIN (
    SELECT service_date, request_id, max(fetched_at) AS fetched_at FROM plan_responses GROUP BY ALL
) USING (service_date, request_id, fetched_at)
