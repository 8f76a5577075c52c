-- Every hour that a feed should cover is spelled out; runs of missing ones are numbered.
WITH present AS (
    SELECT 'weather' AS feed, CAST(spot_id AS VARCHAR) AS item_key, date_trunc('hour', observation_time) AS hour FROM weather_hourly
    UNION
    SELECT 'marine', CAST(spot_id AS VARCHAR), date_trunc('hour', observation_time) FROM marine_hourly
    UNION
    SELECT 'tide', tide_station_id, date_trunc('hour', observation_time) FROM tide_samples
),
spans AS (SELECT feed, min(hour) AS first_hour, max(hour) AS last_hour FROM present GROUP BY feed),
items AS (
    SELECT f.feed, CAST(spot_id AS VARCHAR) AS item_key, NULL::TIMESTAMPTZ AS opened, NULL::TIMESTAMPTZ AS closed
    FROM surf_spots, (VALUES ('weather'), ('marine')) AS f(feed)
    UNION
    SELECT 'tide', tide_station_id, valid_from, valid_to FROM tide_stations
),
missing AS (
    SELECT i.feed, i.item_key, h.hour
    FROM items i
    JOIN spans s ON s.feed = i.feed, unnest(generate_series(s.first_hour, s.last_hour, INTERVAL 1 HOUR)) AS h(hour)
    WHERE (i.opened IS NULL OR h.hour >= i.opened) AND (i.closed IS NULL OR h.hour < i.closed)
      AND NOT EXISTS (SELECT 1 FROM present p WHERE p.feed = i.feed AND p.item_key = i.item_key AND p.hour = h.hour)
),
runs AS (
    SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY feed, item_key ORDER BY hour) AS run FROM missing
)
SELECT feed, item_key, min(hour) AS start_time, max(hour) + INTERVAL 1 HOUR AS end_time, count(*) AS hours
FROM runs GROUP BY feed, item_key, run
