SELECT spot_id, timezone('UTC', observation_time) AS observation_time
FROM weather_hourly
WHERE CAST(timezone('UTC', observation_time) AS DATE)
      BETWEEN DATE '2026-11-07' AND DATE '2026-11-07' + INTERVAL 7 DAY
