WITH r AS (
SELECT v.spot_id, timezone('UTC', v.observation_time) AS observation_time, v.forecast_horizon_days,
       v.temperature_2m AS forecast_air_temperature_c,
       w.temperature_2m AS actual_air_temperature_c,
       v.temperature_2m - w.temperature_2m AS air_temperature_error,
       abs(v.temperature_2m - w.temperature_2m) AS air_temperature_abs_error,
       v.wind_speed_10m AS forecast_wind_speed_kmh,
       w.wind_speed_10m AS actual_wind_speed_kmh,
       v.wind_speed_10m - w.wind_speed_10m AS wind_speed_error,
       abs(v.wind_speed_10m - w.wind_speed_10m) AS wind_speed_abs_error,
       v.wind_gusts_10m AS forecast_wind_gusts_kmh,
       w.wind_gusts_10m AS actual_wind_gusts_kmh,
       v.wind_gusts_10m - w.wind_gusts_10m AS wind_gusts_error,
       abs(v.wind_gusts_10m - w.wind_gusts_10m) AS wind_gusts_abs_error,
       v.precipitation AS forecast_precipitation_mm,
       w.precipitation AS actual_precipitation_mm,
       v.precipitation - w.precipitation AS precipitation_error,
       abs(v.precipitation - w.precipitation) AS precipitation_abs_error,
       v.cloud_cover AS forecast_cloud_cover_pct,
       w.cloud_cover AS actual_cloud_cover_pct,
       v.cloud_cover - w.cloud_cover AS cloud_cover_error,
       abs(v.cloud_cover - w.cloud_cover) AS cloud_cover_abs_error,
       v.wind_direction_10m AS forecast_wind_direction_deg,
       w.wind_direction_10m AS actual_wind_direction_deg
FROM forecast_vintages v
JOIN weather_hourly w ON w.spot_id = v.spot_id AND w.observation_time = v.observation_time
JOIN marine_hourly m ON m.spot_id = w.spot_id AND m.observation_time = w.observation_time
JOIN surf_spots s ON s.spot_id = w.spot_id AND s.break_profile IS NOT NULL
)
SELECT spot_id, forecast_horizon_days, count(*) AS n_hours,
       avg(wind_speed_abs_error) AS mean_abs_wind_speed_error,
       avg(air_temperature_abs_error) AS mean_abs_air_temperature_error,
       avg(wind_gusts_abs_error) AS mean_abs_wind_gusts_error,
       max(wind_speed_abs_error) AS max_abs_wind_speed_error
FROM r GROUP BY spot_id, forecast_horizon_days
