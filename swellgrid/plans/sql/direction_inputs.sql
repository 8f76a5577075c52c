WITH a AS (
    SELECT s.spot_id, timezone('UTC', w.observation_time) AS observation_time,
           m.swell_wave_direction AS swell, w.wind_direction_10m AS wind
    FROM surf_spots s
    JOIN weather_hourly w ON w.spot_id = s.spot_id
    JOIN marine_hourly m ON m.spot_id = s.spot_id AND m.observation_time = w.observation_time
    WHERE s.break_profile IS NOT NULL
)
SELECT spot_id, observation_time, 'SWELL' AS direction_type, swell AS direction_deg FROM a
UNION ALL
SELECT spot_id, observation_time, 'WIND', wind FROM a
