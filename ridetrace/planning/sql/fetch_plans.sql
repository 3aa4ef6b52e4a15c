-- uses: plan_requests_from_taps
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY reply_id) AS attempt FROM planner_replies
), last_calls AS (
    SELECT * FROM calls WHERE attempt = 3 OR (attempt < 3 AND status NOT IN (502, 503, 504))
    QUALIFY attempt = min(attempt) OVER (PARTITION BY url)
)
SELECT service_date, request_id, url,
    CASE WHEN status = 200 THEN 'answered' WHEN status NOT IN (502, 503, 504) THEN 'refused'
        ELSE 'unavailable' END AS outcome,
    if(url IS NULL, 0, coalesce(attempt, 3))::int AS attempts,
    status, latency_s, if(status = 200, body, NULL) AS response_json
FROM plan_requests_from_taps LEFT JOIN last_calls USING (url)
