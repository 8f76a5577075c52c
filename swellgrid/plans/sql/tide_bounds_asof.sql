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
    SELECT g.*, g.water_level_m - p.water_level_m AS rate
    FROM given g LEFT JOIN given p
      ON p.spot_id = g.spot_id AND p.tide_station_id = g.tide_station_id
     AND p.t = g.t - INTERVAL 1 HOUR
), aligned AS (
    SELECT w.spot_id, w.observation_time AS t
    FROM surf_spots s
    JOIN weather_hourly w ON w.spot_id = s.spot_id
    JOIN marine_hourly m ON m.spot_id = s.spot_id AND m.observation_time = w.observation_time
    WHERE s.break_profile IS NOT NULL
), trending AS (
    SELECT r.spot_id, r.tide_station_id, r.t, r.water_level_m,
           CASE WHEN r.rate > 0.01 THEN 1 ELSE -1 END AS dir
    FROM rated r JOIN (SELECT DISTINCT spot_id, t FROM aligned) a ON a.spot_id = r.spot_id AND a.t = r.t
    WHERE r.water_level_m IS NOT NULL AND (r.rate > 0.01 OR r.rate < -0.01)
), changes AS (
    SELECT *, lead(dir) OVER (PARTITION BY spot_id ORDER BY t, tide_station_id) AS next_dir
    FROM trending
), turns AS (
    SELECT spot_id, t AS turning_time, arg_min(water_level_m, tide_station_id) AS turning_level
    FROM changes WHERE dir * next_dir = -1 GROUP BY spot_id, t
), prev AS (
    SELECT a.spot_id, a.t, p.turning_time AS pt, p.turning_level AS pl
    FROM aligned a ASOF LEFT JOIN turns p ON a.spot_id = p.spot_id AND a.t >= p.turning_time
), nxt AS (
    SELECT a.spot_id, a.t, a.pt, a.pl, n.turning_time AS nt, n.turning_level AS nl
    FROM prev a ASOF LEFT JOIN turns n ON a.spot_id = n.spot_id AND a.t < n.turning_time
)
SELECT spot_id, timezone('UTC', t) AS observation_time,
       timezone('UTC', pt) AS prev_turning_time, pl AS prev_turning_level,
       timezone('UTC', nt) AS next_turning_time, nl AS next_turning_level
FROM nxt
