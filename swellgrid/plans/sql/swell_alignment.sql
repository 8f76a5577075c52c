WITH a AS (
    SELECT s.spot_id, timezone('UTC', w.observation_time) AS observation_time,
           m.swell_wave_direction AS d
    FROM surf_spots s
    JOIN weather_hourly w ON w.spot_id = s.spot_id
    JOIN marine_hourly m ON m.spot_id = s.spot_id AND m.observation_time = w.observation_time
    WHERE s.break_profile IS NOT NULL
), win AS (
    SELECT spot_id, x.direction_min_deg AS lo, x.direction_max_deg AS hi
    FROM (SELECT spot_id, unnest(direction_windows) AS x FROM surf_spots)
    WHERE x.direction_type = 'SWELL'
), raw_centre AS (
    SELECT spot_id, CASE WHEN lo > hi THEN (lo + hi + 360) / 2 - 360 ELSE (lo + hi) / 2 END AS c0
    FROM win
), centre AS (
    SELECT spot_id, CASE WHEN c0 % 360 < 0 THEN (c0 % 360 + 360) % 360 ELSE c0 % 360 END AS c
    FROM raw_centre
)
SELECT a.spot_id, a.observation_time,
       CASE WHEN a.d IS NULL THEN NULL ELSE (
           SELECT min(least(abs(a.d - c.c), 360 - abs(a.d - c.c))) FROM centre c WHERE c.spot_id = a.spot_id
       ) END AS swell_direction_alignment_deg
FROM a
