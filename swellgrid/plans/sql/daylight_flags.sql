WITH a AS (
    SELECT s.spot_id, s.timezone, w.observation_time AS t,
           timezone(s.timezone, w.observation_time) AS local_t
    FROM surf_spots s
    JOIN weather_hourly w ON w.spot_id = s.spot_id
    JOIN marine_hourly m ON m.spot_id = s.spot_id AND m.observation_time = w.observation_time
    WHERE s.break_profile IS NOT NULL
)
SELECT a.spot_id, timezone('UTC', a.t) AS observation_time,
       coalesce(a.local_t >= timezone(a.timezone, d.sunrise) AND a.local_t <= timezone(a.timezone, d.sunset), false) AS is_daylight,
       coalesce(a.local_t >= timezone(a.timezone, d.first_light) AND a.local_t <= timezone(a.timezone, d.last_light), false) AS is_surfable_light
FROM a LEFT JOIN daylight_days d
  ON d.spot_id = a.spot_id AND d.observation_date = CAST(a.local_t AS DATE)
