-- uses: good_answers, answered_legs
SELECT * EXCLUDE (fetched_at)
FROM answered_legs
SEMI JOIN (
    SELECT service_date, request_id, max(fetched_at) AS fetched_at FROM good_answers GROUP BY ALL
) USING (service_date, request_id, fetched_at)
UNION BY NAME
SELECT * FROM planned_legs ANTI JOIN good_answers USING (service_date, request_id)
