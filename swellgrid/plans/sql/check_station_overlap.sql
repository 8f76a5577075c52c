SELECT DISTINCT a.spot_id, a.tide_station_id AS station_a, b.tide_station_id AS station_b
FROM tide_stations a JOIN tide_stations b
  ON a.spot_id = b.spot_id AND a.tide_station_id < b.tide_station_id
WHERE (a.valid_from IS NULL OR b.valid_to IS NULL OR a.valid_from < b.valid_to)
  AND (b.valid_from IS NULL OR a.valid_to IS NULL OR b.valid_from < a.valid_to)
