SELECT 'weather_hourly' AS table_name, 'spot_id' AS column_name, CAST(c.spot_id AS VARCHAR) AS value, count(*) AS n_rows
FROM weather_hourly c WHERE c.spot_id IS NOT NULL AND c.spot_id NOT IN (SELECT spot_id FROM surf_spots WHERE spot_id IS NOT NULL) GROUP BY c.spot_id
UNION ALL SELECT 'marine_hourly', 'spot_id', CAST(c.spot_id AS VARCHAR), count(*)
FROM marine_hourly c WHERE c.spot_id IS NOT NULL AND c.spot_id NOT IN (SELECT spot_id FROM surf_spots WHERE spot_id IS NOT NULL) GROUP BY c.spot_id
UNION ALL SELECT 'daylight_days', 'spot_id', CAST(c.spot_id AS VARCHAR), count(*)
FROM daylight_days c WHERE c.spot_id IS NOT NULL AND c.spot_id NOT IN (SELECT spot_id FROM surf_spots WHERE spot_id IS NOT NULL) GROUP BY c.spot_id
UNION ALL SELECT 'tide_stations', 'spot_id', CAST(c.spot_id AS VARCHAR), count(*)
FROM tide_stations c WHERE c.spot_id IS NOT NULL AND c.spot_id NOT IN (SELECT spot_id FROM surf_spots WHERE spot_id IS NOT NULL) GROUP BY c.spot_id
UNION ALL SELECT 'spot_thresholds', 'spot_id', CAST(c.spot_id AS VARCHAR), count(*)
FROM spot_thresholds c WHERE c.spot_id IS NOT NULL AND c.spot_id NOT IN (SELECT spot_id FROM surf_spots WHERE spot_id IS NOT NULL) GROUP BY c.spot_id
UNION ALL SELECT 'tide_samples', 'tide_station_id', c.tide_station_id, count(*)
FROM tide_samples c WHERE c.tide_station_id IS NOT NULL AND c.tide_station_id NOT IN (SELECT tide_station_id FROM tide_stations WHERE tide_station_id IS NOT NULL) GROUP BY c.tide_station_id
UNION ALL SELECT 'buoy_readings', 'platform_id', c.platform_id, count(*)
FROM buoy_readings c WHERE c.platform_id IS NOT NULL AND c.platform_id NOT IN (SELECT platform_id FROM buoy_platforms WHERE platform_id IS NOT NULL) GROUP BY c.platform_id
