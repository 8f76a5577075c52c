SELECT tide_station_id, timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to
FROM tide_stations
WHERE valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_from >= valid_to
