-- uses: taps, infer_destinations
WITH origins AS (
    SELECT o_stop_id AS from_stop_id, count(*) AS origin_taps
    FROM taps
    WHERE service_date IN (SELECT service_date FROM planned_legs)
    GROUP BY ALL
)
SELECT from_stop_id, to_stop_id, count(*) AS trips, count(DISTINCT card_num) AS cards,
    count(*) FILTER (num_transfers > 0) AS with_transfer, avg(obs_duration_mins) AS mean_mins,
    trips * min(origin_taps) / sum(trips) OVER (PARTITION BY from_stop_id) AS expanded_trips
FROM infer_destinations JOIN origins USING (from_stop_id)
GROUP BY from_stop_id, to_stop_id
