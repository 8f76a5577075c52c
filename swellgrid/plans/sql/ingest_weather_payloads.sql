WITH landed AS (
    SELECT DISTINCT landing_file, item_key, fetched_at, payload
    FROM feed_payloads WHERE provider = 'weather'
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
      AND (json_extract(h, '$.temperature_2m') IS NULL OR json_type(json_extract(h, '$.temperature_2m')) = 'NULL' OR json_array_length(json_extract(h, '$.temperature_2m')) = json_array_length(tm))
      AND (json_extract(h, '$.apparent_temperature') IS NULL OR json_type(json_extract(h, '$.apparent_temperature')) = 'NULL' OR json_array_length(json_extract(h, '$.apparent_temperature')) = json_array_length(tm))
      AND (json_extract(h, '$.dew_point_2m') IS NULL OR json_type(json_extract(h, '$.dew_point_2m')) = 'NULL' OR json_array_length(json_extract(h, '$.dew_point_2m')) = json_array_length(tm))
      AND (json_extract(h, '$.relative_humidity_2m') IS NULL OR json_type(json_extract(h, '$.relative_humidity_2m')) = 'NULL' OR json_array_length(json_extract(h, '$.relative_humidity_2m')) = json_array_length(tm))
      AND (json_extract(h, '$.precipitation') IS NULL OR json_type(json_extract(h, '$.precipitation')) = 'NULL' OR json_array_length(json_extract(h, '$.precipitation')) = json_array_length(tm))
      AND (json_extract(h, '$.rain') IS NULL OR json_type(json_extract(h, '$.rain')) = 'NULL' OR json_array_length(json_extract(h, '$.rain')) = json_array_length(tm))
      AND (json_extract(h, '$.showers') IS NULL OR json_type(json_extract(h, '$.showers')) = 'NULL' OR json_array_length(json_extract(h, '$.showers')) = json_array_length(tm))
      AND (json_extract(h, '$.snowfall') IS NULL OR json_type(json_extract(h, '$.snowfall')) = 'NULL' OR json_array_length(json_extract(h, '$.snowfall')) = json_array_length(tm))
      AND (json_extract(h, '$.weather_code') IS NULL OR json_type(json_extract(h, '$.weather_code')) = 'NULL' OR json_array_length(json_extract(h, '$.weather_code')) = json_array_length(tm))
      AND (json_extract(h, '$.cloud_cover') IS NULL OR json_type(json_extract(h, '$.cloud_cover')) = 'NULL' OR json_array_length(json_extract(h, '$.cloud_cover')) = json_array_length(tm))
      AND (json_extract(h, '$.cloud_cover_low') IS NULL OR json_type(json_extract(h, '$.cloud_cover_low')) = 'NULL' OR json_array_length(json_extract(h, '$.cloud_cover_low')) = json_array_length(tm))
      AND (json_extract(h, '$.cloud_cover_mid') IS NULL OR json_type(json_extract(h, '$.cloud_cover_mid')) = 'NULL' OR json_array_length(json_extract(h, '$.cloud_cover_mid')) = json_array_length(tm))
      AND (json_extract(h, '$.cloud_cover_high') IS NULL OR json_type(json_extract(h, '$.cloud_cover_high')) = 'NULL' OR json_array_length(json_extract(h, '$.cloud_cover_high')) = json_array_length(tm))
      AND (json_extract(h, '$.wind_speed_10m') IS NULL OR json_type(json_extract(h, '$.wind_speed_10m')) = 'NULL' OR json_array_length(json_extract(h, '$.wind_speed_10m')) = json_array_length(tm))
      AND (json_extract(h, '$.wind_direction_10m') IS NULL OR json_type(json_extract(h, '$.wind_direction_10m')) = 'NULL' OR json_array_length(json_extract(h, '$.wind_direction_10m')) = json_array_length(tm))
      AND (json_extract(h, '$.wind_gusts_10m') IS NULL OR json_type(json_extract(h, '$.wind_gusts_10m')) = 'NULL' OR json_array_length(json_extract(h, '$.wind_gusts_10m')) = json_array_length(tm))
      AND (json_extract(h, '$.pressure_msl') IS NULL OR json_type(json_extract(h, '$.pressure_msl')) = 'NULL' OR json_array_length(json_extract(h, '$.pressure_msl')) = json_array_length(tm))
      AND (json_extract(h, '$.surface_pressure') IS NULL OR json_type(json_extract(h, '$.surface_pressure')) = 'NULL' OR json_array_length(json_extract(h, '$.surface_pressure')) = json_array_length(tm))
      AND (json_extract(h, '$.visibility') IS NULL OR json_type(json_extract(h, '$.visibility')) = 'NULL' OR json_array_length(json_extract(h, '$.visibility')) = json_array_length(tm))
), positions AS (
    SELECT *, unnest(range(CAST(json_array_length(tm) AS BIGINT))) AS i FROM good
), typed AS (
    SELECT TRY_CAST(item_key AS BIGINT) AS spot_id,
           TRY_CAST(regexp_extract(json_extract_string(tm, '$[' || i || ']'),
                    '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)', 1) AS TIMESTAMP) AS t,
           latitude, longitude, elevation,
           TRY_CAST(json_extract(h, '$.temperature_2m[' || i || ']') AS DOUBLE) AS temperature_2m,
           TRY_CAST(json_extract(h, '$.apparent_temperature[' || i || ']') AS DOUBLE) AS apparent_temperature,
           TRY_CAST(json_extract(h, '$.dew_point_2m[' || i || ']') AS DOUBLE) AS dew_point_2m,
           TRY_CAST(json_extract(h, '$.relative_humidity_2m[' || i || ']') AS DOUBLE) AS relative_humidity_2m,
           TRY_CAST(json_extract(h, '$.precipitation[' || i || ']') AS DOUBLE) AS precipitation,
           TRY_CAST(json_extract(h, '$.rain[' || i || ']') AS DOUBLE) AS rain,
           TRY_CAST(json_extract(h, '$.showers[' || i || ']') AS DOUBLE) AS showers,
           TRY_CAST(json_extract(h, '$.snowfall[' || i || ']') AS DOUBLE) AS snowfall,
           TRY_CAST(json_extract(h, '$.weather_code[' || i || ']') AS INTEGER) AS weather_code,
           TRY_CAST(json_extract(h, '$.cloud_cover[' || i || ']') AS DOUBLE) AS cloud_cover,
           TRY_CAST(json_extract(h, '$.cloud_cover_low[' || i || ']') AS DOUBLE) AS cloud_cover_low,
           TRY_CAST(json_extract(h, '$.cloud_cover_mid[' || i || ']') AS DOUBLE) AS cloud_cover_mid,
           TRY_CAST(json_extract(h, '$.cloud_cover_high[' || i || ']') AS DOUBLE) AS cloud_cover_high,
           TRY_CAST(json_extract(h, '$.wind_speed_10m[' || i || ']') AS DOUBLE) AS wind_speed_10m,
           TRY_CAST(json_extract(h, '$.wind_direction_10m[' || i || ']') AS DOUBLE) AS wind_direction_10m,
           TRY_CAST(json_extract(h, '$.wind_gusts_10m[' || i || ']') AS DOUBLE) AS wind_gusts_10m,
           TRY_CAST(json_extract(h, '$.pressure_msl[' || i || ']') AS DOUBLE) AS pressure_msl,
           TRY_CAST(json_extract(h, '$.surface_pressure[' || i || ']') AS DOUBLE) AS surface_pressure,
           TRY_CAST(json_extract(h, '$.visibility[' || i || ']') AS DOUBLE) AS visibility,
           fetched_at, landing_file
    FROM positions
), winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY spot_id, t ORDER BY fetched_at DESC, landing_file DESC) AS rn
        FROM typed WHERE spot_id IS NOT NULL AND t IS NOT NULL
    ) WHERE rn = 1
)
SELECT w.spot_id, timezone('UTC', w.observation_time) AS observation_time, w.latitude, w.longitude, w.elevation,
       w.temperature_2m, w.apparent_temperature, w.dew_point_2m, w.relative_humidity_2m, w.precipitation, w.rain, w.showers, w.snowfall, w.weather_code, w.cloud_cover, w.cloud_cover_low, w.cloud_cover_mid, w.cloud_cover_high, w.wind_speed_10m, w.wind_direction_10m, w.wind_gusts_10m, w.pressure_msl, w.surface_pressure, w.visibility, timezone('UTC', w.ingested_at) AS ingested_at
FROM weather_hourly w
WHERE NOT EXISTS (SELECT 1 FROM winners n WHERE n.spot_id = w.spot_id AND n.t = timezone('UTC', w.observation_time))
UNION ALL
SELECT spot_id, t, latitude, longitude, elevation, temperature_2m, apparent_temperature, dew_point_2m, relative_humidity_2m, precipitation, rain, showers, snowfall, weather_code, cloud_cover, cloud_cover_low, cloud_cover_mid, cloud_cover_high, wind_speed_10m, wind_direction_10m, wind_gusts_10m, pressure_msl, surface_pressure, visibility, timezone('UTC', fetched_at)
FROM winners
