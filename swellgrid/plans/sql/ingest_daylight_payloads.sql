WITH landed AS (
    SELECT DISTINCT landing_file, item_key, fetched_at, payload
    FROM feed_payloads WHERE provider = 'daylight'
), parsed AS (
    SELECT item_key, landing_file, fetched_at,
           json_extract(payload, '$.days') AS days,
           json_extract_string(payload, '$.tzid') AS tz,
           TRY_CAST(json_extract(payload, '$.lat') AS DOUBLE) AS lat,
           TRY_CAST(json_extract(payload, '$.lng') AS DOUBLE) AS lng
    FROM landed WHERE json_valid(payload)
), good AS (
    SELECT * FROM parsed WHERE days IS NOT NULL AND json_type(days) = 'ARRAY'
), elements AS (
    SELECT item_key, landing_file, fetched_at, tz, lat, lng,
           unnest(from_json(days, '[{"date":"VARCHAR","utc_offset":"VARCHAR","day_length":"INTEGER",
               "sunrise":"VARCHAR","sunset":"VARCHAR","dawn":"VARCHAR","dusk":"VARCHAR",
               "first_light":"VARCHAR","last_light":"VARCHAR","civil_twilight_begin":"VARCHAR",
               "civil_twilight_end":"VARCHAR"}]')) AS e
    FROM good
), typed AS (
    SELECT TRY_CAST(item_key AS BIGINT) AS spot_id, TRY_CAST(e.date AS DATE) AS observation_date,
           tz AS timezone, e.utc_offset AS utc_offset, lat AS latitude, lng AS longitude,
           TRY_CAST(e.sunrise AS TIMESTAMPTZ) AS sunrise, TRY_CAST(e.sunset AS TIMESTAMPTZ) AS sunset,
           TRY_CAST(e.dawn AS TIMESTAMPTZ) AS dawn, TRY_CAST(e.dusk AS TIMESTAMPTZ) AS dusk,
           TRY_CAST(e.first_light AS TIMESTAMPTZ) AS first_light, TRY_CAST(e.last_light AS TIMESTAMPTZ) AS last_light,
           TRY_CAST(e.civil_twilight_begin AS TIMESTAMPTZ) AS civil_twilight_begin,
           TRY_CAST(e.civil_twilight_end AS TIMESTAMPTZ) AS civil_twilight_end,
           e.day_length AS day_length_seconds, fetched_at, landing_file
    FROM elements
), winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY spot_id, observation_date ORDER BY fetched_at DESC, landing_file DESC) AS rn
        FROM typed WHERE spot_id IS NOT NULL AND observation_date IS NOT NULL
    ) WHERE rn = 1
)
SELECT d.spot_id, d.observation_date, d.timezone, d.utc_offset, d.latitude, d.longitude,
       timezone('UTC', d.sunrise) AS sunrise, timezone('UTC', d.sunset) AS sunset,
       timezone('UTC', d.dawn) AS dawn, timezone('UTC', d.dusk) AS dusk,
       timezone('UTC', d.first_light) AS first_light, timezone('UTC', d.last_light) AS last_light,
       timezone('UTC', d.civil_twilight_begin) AS civil_twilight_begin,
       timezone('UTC', d.civil_twilight_end) AS civil_twilight_end,
       d.day_length_seconds, timezone('UTC', d.ingested_at) AS ingested_at
FROM daylight_days d
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.spot_id = d.spot_id AND w.observation_date = d.observation_date)
UNION ALL
SELECT spot_id, observation_date, timezone, utc_offset, latitude, longitude,
       timezone('UTC', sunrise), timezone('UTC', sunset), timezone('UTC', dawn), timezone('UTC', dusk),
       timezone('UTC', first_light), timezone('UTC', last_light), timezone('UTC', civil_twilight_begin),
       timezone('UTC', civil_twilight_end), day_length_seconds, timezone('UTC', fetched_at)
FROM winners
