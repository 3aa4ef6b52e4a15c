-- uses: taps
WITH RECURSIVE ordered AS (
    SELECT service_date, card_num, boarding_id, o_boarding_time,
        row_number() OVER (
            PARTITION BY service_date, card_num ORDER BY o_boarding_time, boarding_id) AS place
    FROM taps
    WHERE card_num IS NOT NULL
), charged AS (
    SELECT *, 1 AS chain_num, o_boarding_time AS paid_at FROM ordered WHERE place = 1
    UNION ALL
    SELECT o.*, chain_num + (seconds_between(paid_at, o.o_boarding_time) > 4200)::int,
        if(seconds_between(paid_at, o.o_boarding_time) > 4200, o.o_boarding_time, paid_at)
    FROM charged JOIN ordered o USING (service_date, card_num)
    WHERE o.place = charged.place + 1
)
SELECT service_date, arg_min(boarding_id, place) AS boarding_id, card_num, chain_num,
    paid_at AS start_time, max(o_boarding_time) AS end_time, count(*) - 1 AS free_taps
FROM charged
GROUP BY ALL
