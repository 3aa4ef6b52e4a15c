SELECT day::date AS service_date, min(feed_id) AS feed_id
FROM (
    SELECT feed_id, unnest(generate_series(valid_from, valid_to, INTERVAL 1 DAY)) AS day
    FROM feed_versions
)
GROUP BY ALL
