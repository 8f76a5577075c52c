WITH landed AS (
    SELECT DISTINCT landing_file, item_key, fetched_at, payload
    FROM feed_payloads WHERE provider = 'tide_timeline'
), parsed AS (
    SELECT item_key, landing_file, fetched_at,
           json_extract(payload, '$.timeline') AS tl,
           json_extract_string(payload, '$.datum') AS datum,
           json_extract_string(payload, '$.units') AS units
    FROM landed WHERE json_valid(payload)
), good AS (
    SELECT * FROM parsed WHERE tl IS NOT NULL AND json_type(tl) = 'ARRAY'
), elements AS (
    SELECT item_key, landing_file, fetched_at, datum, units,
           unnest(from_json(tl, '[{"time":"VARCHAR","level":"DOUBLE"}]')) AS e
    FROM good
), typed AS (
    SELECT item_key AS tide_station_id, TRY_CAST(e.time AS TIMESTAMPTZ) AS t, e.level AS water_level_m,
           datum, units, fetched_at, landing_file
    FROM elements
), winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tide_station_id, t ORDER BY fetched_at DESC, landing_file DESC) AS rn
        FROM typed WHERE t IS NOT NULL AND tide_station_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT s.tide_station_id, timezone('UTC', s.observation_time) AS observation_time, s.water_level_m,
       s.datum, s.units, timezone('UTC', s.ingested_at) AS ingested_at
FROM tide_samples s
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.tide_station_id = s.tide_station_id AND w.t = s.observation_time)
UNION ALL
SELECT tide_station_id, timezone('UTC', t), water_level_m, datum, units, timezone('UTC', fetched_at)
FROM winners
