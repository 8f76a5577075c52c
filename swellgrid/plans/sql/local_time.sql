SELECT w.spot_id, timezone('UTC', w.observation_time) AS observation_time,
       timezone(s.timezone, w.observation_time) AS local_observation_time,
       CAST(timezone(s.timezone, w.observation_time) AS DATE) AS local_date
FROM weather_hourly w JOIN surf_spots s ON s.spot_id = w.spot_id
