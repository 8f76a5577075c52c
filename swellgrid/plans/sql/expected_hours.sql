WITH d AS (
    SELECT DISTINCT d.spot_id, d.observation_date, d.first_light, d.last_light, s.timezone
    FROM daylight_days d JOIN surf_spots s ON s.spot_id = d.spot_id
    WHERE d.first_light IS NOT NULL AND d.last_light IS NOT NULL
), series AS (
    SELECT spot_id, observation_date, first_light, last_light,
           unnest(generate_series(
               timezone(timezone, CAST(observation_date AS TIMESTAMP)),
               timezone(timezone, CAST(observation_date + 1 AS TIMESTAMP)) - INTERVAL 1 HOUR,
               INTERVAL 1 HOUR)) AS t
    FROM d
)
SELECT DISTINCT spot_id, observation_date AS local_date, timezone('UTC', t) AS observation_time
FROM series
WHERE t >= first_light AND t <= last_light
