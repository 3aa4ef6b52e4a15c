-- uses: plan_requests_from_taps
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY reply_id) AS attempt FROM planner_replies
), finals AS (
    SELECT * FROM calls WHERE attempt <= 3 AND status NOT IN (502, 503, 504)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY url)
)
SELECT service_date, request_id, depart_time AS fetched_at, body AS response_json
FROM plan_requests_from_taps JOIN finals USING (url)
WHERE status = 200
