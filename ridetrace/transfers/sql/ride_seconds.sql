SELECT *, seconds_between(obs_start, obs_end) AS seconds
FROM (SELECT DISTINCT * FROM matched_legs)
WHERE leg_mode = 'BUS' AND obs_end > obs_start
