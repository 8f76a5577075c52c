SELECT 'tide_stations' AS table_name, 'tide_station_id' AS column_name, tide_station_id AS value, count(*) AS n_rows
FROM tide_stations WHERE tide_station_id IS NOT NULL GROUP BY tide_station_id HAVING count(*) > 1
UNION ALL SELECT 'buoy_platforms', 'platform_id', platform_id, count(*) FROM buoy_platforms WHERE platform_id IS NOT NULL GROUP BY platform_id HAVING count(*) > 1
UNION ALL SELECT 'weather_hourly', 'id', CAST(id AS VARCHAR), count(*) FROM weather_hourly WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'marine_hourly', 'id', CAST(id AS VARCHAR), count(*) FROM marine_hourly WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'tide_samples', 'id', CAST(id AS VARCHAR), count(*) FROM tide_samples WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
