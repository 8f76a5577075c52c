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
), phases AS (
    SELECT CASE WHEN water_level_m - prev_level IS NULL THEN 'UNKNOWN'
                WHEN water_level_m - prev_level > 0.01 THEN 'RISING'
                WHEN water_level_m - prev_level < -0.01 THEN 'FALLING' ELSE 'STABLE' END AS tide_phase
    FROM rated
), windows AS (
    SELECT unnest(direction_windows) AS w FROM surf_spots
), vals AS (
    SELECT 'direction_type' AS field, w.direction_type AS value FROM windows
    WHERE w.direction_type IS NOT NULL AND w.direction_type NOT IN ('SWELL', 'WIND')
    UNION ALL
    SELECT 'preference_level', w.preference_level FROM windows
    WHERE w.preference_level IS NOT NULL AND w.preference_level NOT IN ('PRIMARY', 'SECONDARY')
    UNION ALL
    SELECT 'break_type', break_profile.break_type FROM surf_spots
    WHERE break_profile.break_type IS NOT NULL AND break_profile.break_type NOT IN ('BEACH_BREAK', 'REEF_BREAK', 'POINT_BREAK')
    UNION ALL
    SELECT 'tide_phase', tide_phase FROM phases
    WHERE tide_phase IS NOT NULL AND tide_phase NOT IN ('RISING', 'FALLING', 'STABLE', 'UNKNOWN')
)
SELECT field, value, count(*) AS n_rows FROM vals GROUP BY field, value
