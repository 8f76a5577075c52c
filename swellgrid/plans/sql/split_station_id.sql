SELECT tide_station_id,
       CASE WHEN strpos(tide_station_id, '/') = 0 THEN tide_station_id
            ELSE substr(tide_station_id, 1, strpos(tide_station_id, '/') - 1) END AS id_source,
       CASE WHEN strpos(tide_station_id, '/') = 0 THEN NULL
            ELSE substr(tide_station_id, strpos(tide_station_id, '/') + 1) END AS id_code
FROM tide_stations
