SELECT 'weather_hourly' AS table_name,
       coalesce(CAST(spot_id AS VARCHAR), '') || '|' || coalesce(strftime(timezone('UTC', observation_time), '%Y-%m-%d %H:%M:%S'), '') AS key_text,
       count(*) AS row_count
FROM weather_hourly GROUP BY spot_id, observation_time HAVING count(*) > 1
UNION ALL
SELECT 'marine_hourly',
       coalesce(CAST(spot_id AS VARCHAR), '') || '|' || coalesce(strftime(timezone('UTC', observation_time), '%Y-%m-%d %H:%M:%S'), ''),
       count(*)
FROM marine_hourly GROUP BY spot_id, observation_time HAVING count(*) > 1
UNION ALL
SELECT 'forecast_vintages',
       coalesce(CAST(spot_id AS VARCHAR), '') || '|' || coalesce(strftime(timezone('UTC', observation_time), '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(CAST(forecast_horizon_days AS VARCHAR), ''),
       count(*)
FROM forecast_vintages GROUP BY spot_id, observation_time, forecast_horizon_days HAVING count(*) > 1
UNION ALL
SELECT 'buoy_readings',
       coalesce(platform_id, '') || '|' || coalesce(time, '') || '|' || coalesce(variable, ''),
       count(*)
FROM buoy_readings GROUP BY platform_id, time, variable HAVING count(*) > 1
