SELECT s.spot_id, timezone('UTC', w.observation_time) AS observation_time, s.timezone,
       s.break_profile.break_orientation_deg AS break_orientation_deg,
       w.wind_speed_10m AS wind_speed_kmh, w.wind_direction_10m AS wind_direction_deg,
       w.wind_gusts_10m AS wind_gusts_kmh, m.wave_height AS wave_height_m,
       m.wave_period AS wave_period_s, m.wave_direction AS wave_direction_deg,
       m.swell_wave_height AS swell_height_m, m.swell_wave_period AS swell_period_s,
       m.swell_wave_direction AS swell_direction_deg,
       m.sea_surface_temperature AS sea_surface_temperature_c
FROM surf_spots s
JOIN weather_hourly w ON w.spot_id = s.spot_id
JOIN marine_hourly m ON m.spot_id = s.spot_id AND m.observation_time = w.observation_time
WHERE s.break_profile IS NOT NULL
