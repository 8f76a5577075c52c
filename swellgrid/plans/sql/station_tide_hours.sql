WITH hourly AS (
    SELECT tide_station_id, date_trunc('hour', observation_time) AS t, water_level_m
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY tide_station_id, date_trunc('hour', observation_time)
            ORDER BY observation_time, id) AS rn
        FROM tide_samples
    ) WHERE rn = 1
), given AS (
    SELECT s.spot_id, h.tide_station_id, h.t, h.water_level_m
    FROM hourly h JOIN tide_stations s
      ON s.tide_station_id = h.tide_station_id
     AND (s.valid_from IS NULL OR s.valid_from <= h.t)
     AND (s.valid_to IS NULL OR s.valid_to > h.t)
), rated AS (
    SELECT g.*, p.water_level_m AS prev_level
    FROM given g LEFT JOIN given p
      ON p.spot_id = g.spot_id AND p.tide_station_id = g.tide_station_id
     AND p.t = g.t - INTERVAL 1 HOUR
)
SELECT spot_id, tide_station_id, timezone('UTC', t) AS observation_time, water_level_m,
       water_level_m - prev_level AS tide_rate_m_per_hour,
       CASE WHEN water_level_m - prev_level IS NULL THEN 'UNKNOWN'
            WHEN water_level_m - prev_level > 0.01 THEN 'RISING'
            WHEN water_level_m - prev_level < -0.01 THEN 'FALLING'
            ELSE 'STABLE' END AS tide_phase
FROM rated
