WITH landed AS (
    SELECT DISTINCT landing_file, item_key, fetched_at, payload
    FROM feed_payloads WHERE provider = 'marine'
), parsed AS (
    SELECT item_key, landing_file, fetched_at, json_extract(payload, '$.hourly') AS h,
           TRY_CAST(json_extract(payload, '$.latitude') AS DOUBLE) AS latitude,
           TRY_CAST(json_extract(payload, '$.longitude') AS DOUBLE) AS longitude,
           TRY_CAST(json_extract(payload, '$.elevation') AS DOUBLE) AS elevation
    FROM landed WHERE json_valid(payload)
), timed AS (
    SELECT *, json_extract(h, '$.time') AS tm FROM parsed
), good AS (
    SELECT * FROM timed
    WHERE tm IS NOT NULL AND json_type(tm) = 'ARRAY'
      AND (json_extract(h, '$.wave_height') IS NULL OR json_type(json_extract(h, '$.wave_height')) = 'NULL' OR json_array_length(json_extract(h, '$.wave_height')) = json_array_length(tm))
      AND (json_extract(h, '$.wave_direction') IS NULL OR json_type(json_extract(h, '$.wave_direction')) = 'NULL' OR json_array_length(json_extract(h, '$.wave_direction')) = json_array_length(tm))
      AND (json_extract(h, '$.wave_period') IS NULL OR json_type(json_extract(h, '$.wave_period')) = 'NULL' OR json_array_length(json_extract(h, '$.wave_period')) = json_array_length(tm))
      AND (json_extract(h, '$.wave_peak_period') IS NULL OR json_type(json_extract(h, '$.wave_peak_period')) = 'NULL' OR json_array_length(json_extract(h, '$.wave_peak_period')) = json_array_length(tm))
      AND (json_extract(h, '$.wind_wave_height') IS NULL OR json_type(json_extract(h, '$.wind_wave_height')) = 'NULL' OR json_array_length(json_extract(h, '$.wind_wave_height')) = json_array_length(tm))
      AND (json_extract(h, '$.wind_wave_direction') IS NULL OR json_type(json_extract(h, '$.wind_wave_direction')) = 'NULL' OR json_array_length(json_extract(h, '$.wind_wave_direction')) = json_array_length(tm))
      AND (json_extract(h, '$.wind_wave_period') IS NULL OR json_type(json_extract(h, '$.wind_wave_period')) = 'NULL' OR json_array_length(json_extract(h, '$.wind_wave_period')) = json_array_length(tm))
      AND (json_extract(h, '$.wind_wave_peak_period') IS NULL OR json_type(json_extract(h, '$.wind_wave_peak_period')) = 'NULL' OR json_array_length(json_extract(h, '$.wind_wave_peak_period')) = json_array_length(tm))
      AND (json_extract(h, '$.swell_wave_height') IS NULL OR json_type(json_extract(h, '$.swell_wave_height')) = 'NULL' OR json_array_length(json_extract(h, '$.swell_wave_height')) = json_array_length(tm))
      AND (json_extract(h, '$.swell_wave_direction') IS NULL OR json_type(json_extract(h, '$.swell_wave_direction')) = 'NULL' OR json_array_length(json_extract(h, '$.swell_wave_direction')) = json_array_length(tm))
      AND (json_extract(h, '$.swell_wave_period') IS NULL OR json_type(json_extract(h, '$.swell_wave_period')) = 'NULL' OR json_array_length(json_extract(h, '$.swell_wave_period')) = json_array_length(tm))
      AND (json_extract(h, '$.swell_wave_peak_period') IS NULL OR json_type(json_extract(h, '$.swell_wave_peak_period')) = 'NULL' OR json_array_length(json_extract(h, '$.swell_wave_peak_period')) = json_array_length(tm))
      AND (json_extract(h, '$.sea_surface_temperature') IS NULL OR json_type(json_extract(h, '$.sea_surface_temperature')) = 'NULL' OR json_array_length(json_extract(h, '$.sea_surface_temperature')) = json_array_length(tm))
      AND (json_extract(h, '$.sea_level_height_msl') IS NULL OR json_type(json_extract(h, '$.sea_level_height_msl')) = 'NULL' OR json_array_length(json_extract(h, '$.sea_level_height_msl')) = json_array_length(tm))
      AND (json_extract(h, '$.ocean_current_velocity') IS NULL OR json_type(json_extract(h, '$.ocean_current_velocity')) = 'NULL' OR json_array_length(json_extract(h, '$.ocean_current_velocity')) = json_array_length(tm))
      AND (json_extract(h, '$.ocean_current_direction') IS NULL OR json_type(json_extract(h, '$.ocean_current_direction')) = 'NULL' OR json_array_length(json_extract(h, '$.ocean_current_direction')) = json_array_length(tm))
), positions AS (
    SELECT *, unnest(range(CAST(json_array_length(tm) AS BIGINT))) AS i FROM good
), typed AS (
    SELECT TRY_CAST(item_key AS BIGINT) AS spot_id,
           TRY_CAST(regexp_extract(json_extract_string(tm, '$[' || i || ']'),
                    '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)', 1) AS TIMESTAMP) AS t,
           latitude, longitude, elevation,
           TRY_CAST(json_extract(h, '$.wave_height[' || i || ']') AS DOUBLE) AS wave_height,
           TRY_CAST(json_extract(h, '$.wave_direction[' || i || ']') AS DOUBLE) AS wave_direction,
           TRY_CAST(json_extract(h, '$.wave_period[' || i || ']') AS DOUBLE) AS wave_period,
           TRY_CAST(json_extract(h, '$.wave_peak_period[' || i || ']') AS DOUBLE) AS wave_peak_period,
           TRY_CAST(json_extract(h, '$.wind_wave_height[' || i || ']') AS DOUBLE) AS wind_wave_height,
           TRY_CAST(json_extract(h, '$.wind_wave_direction[' || i || ']') AS DOUBLE) AS wind_wave_direction,
           TRY_CAST(json_extract(h, '$.wind_wave_period[' || i || ']') AS DOUBLE) AS wind_wave_period,
           TRY_CAST(json_extract(h, '$.wind_wave_peak_period[' || i || ']') AS DOUBLE) AS wind_wave_peak_period,
           TRY_CAST(json_extract(h, '$.swell_wave_height[' || i || ']') AS DOUBLE) AS swell_wave_height,
           TRY_CAST(json_extract(h, '$.swell_wave_direction[' || i || ']') AS DOUBLE) AS swell_wave_direction,
           TRY_CAST(json_extract(h, '$.swell_wave_period[' || i || ']') AS DOUBLE) AS swell_wave_period,
           TRY_CAST(json_extract(h, '$.swell_wave_peak_period[' || i || ']') AS DOUBLE) AS swell_wave_peak_period,
           TRY_CAST(json_extract(h, '$.sea_surface_temperature[' || i || ']') AS DOUBLE) AS sea_surface_temperature,
           TRY_CAST(json_extract(h, '$.sea_level_height_msl[' || i || ']') AS DOUBLE) AS sea_level_height_msl,
           TRY_CAST(json_extract(h, '$.ocean_current_velocity[' || i || ']') AS DOUBLE) AS ocean_current_velocity,
           TRY_CAST(json_extract(h, '$.ocean_current_direction[' || i || ']') AS DOUBLE) AS ocean_current_direction,
           fetched_at, landing_file
    FROM positions
), winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY spot_id, t ORDER BY fetched_at DESC, landing_file DESC) AS rn
        FROM typed WHERE spot_id IS NOT NULL AND t IS NOT NULL
    ) WHERE rn = 1
)
SELECT w.spot_id, timezone('UTC', w.observation_time) AS observation_time, w.latitude, w.longitude, w.elevation,
       w.wave_height, w.wave_direction, w.wave_period, w.wave_peak_period, w.wind_wave_height, w.wind_wave_direction, w.wind_wave_period, w.wind_wave_peak_period, w.swell_wave_height, w.swell_wave_direction, w.swell_wave_period, w.swell_wave_peak_period, w.sea_surface_temperature, w.sea_level_height_msl, w.ocean_current_velocity, w.ocean_current_direction, timezone('UTC', w.ingested_at) AS ingested_at
FROM marine_hourly w
WHERE NOT EXISTS (SELECT 1 FROM winners n WHERE n.spot_id = w.spot_id AND n.t = timezone('UTC', w.observation_time))
UNION ALL
SELECT spot_id, t, latitude, longitude, elevation, wave_height, wave_direction, wave_period, wave_peak_period, wind_wave_height, wind_wave_direction, wind_wave_period, wind_wave_peak_period, swell_wave_height, swell_wave_direction, swell_wave_period, swell_wave_peak_period, sea_surface_temperature, sea_level_height_msl, ocean_current_velocity, ocean_current_direction, timezone('UTC', fetched_at)
FROM winners
