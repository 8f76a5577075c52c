SELECT 'not_null' AS rule, 'weather_hourly' AS table_name, 'spot_id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM weather_hourly WHERE spot_id IS NULL
UNION ALL SELECT 'not_null', 'weather_hourly', 'observation_time', CAST(id AS VARCHAR) FROM weather_hourly WHERE observation_time IS NULL
UNION ALL SELECT 'not_null', 'marine_hourly', 'spot_id', CAST(id AS VARCHAR) FROM marine_hourly WHERE spot_id IS NULL
UNION ALL SELECT 'not_null', 'marine_hourly', 'observation_time', CAST(id AS VARCHAR) FROM marine_hourly WHERE observation_time IS NULL
UNION ALL SELECT 'not_null', 'tide_samples', 'tide_station_id', CAST(id AS VARCHAR) FROM tide_samples WHERE tide_station_id IS NULL
UNION ALL SELECT 'not_null', 'tide_samples', 'observation_time', CAST(id AS VARCHAR) FROM tide_samples WHERE observation_time IS NULL
UNION ALL SELECT 'not_null', 'daylight_days', 'spot_id', CAST(id AS VARCHAR) FROM daylight_days WHERE spot_id IS NULL
UNION ALL SELECT 'not_null', 'daylight_days', 'observation_date', CAST(id AS VARCHAR) FROM daylight_days WHERE observation_date IS NULL
UNION ALL SELECT 'not_null', 'tide_stations', 'tide_station_id', tide_station_id FROM tide_stations WHERE tide_station_id IS NULL
UNION ALL SELECT 'not_null', 'tide_stations', 'spot_id', tide_station_id FROM tide_stations WHERE spot_id IS NULL
UNION ALL SELECT 'not_null', 'tide_stations', 'station_name', tide_station_id FROM tide_stations WHERE station_name IS NULL
UNION ALL SELECT 'not_null', 'tide_stations', 'latitude', tide_station_id FROM tide_stations WHERE latitude IS NULL
UNION ALL SELECT 'not_null', 'tide_stations', 'longitude', tide_station_id FROM tide_stations WHERE longitude IS NULL
UNION ALL SELECT 'not_null', 'tide_stations', 'distance_to_spot_km', tide_station_id FROM tide_stations WHERE distance_to_spot_km IS NULL
