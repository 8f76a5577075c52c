WITH a AS (
    SELECT s.spot_id, timezone('UTC', w.observation_time) AS observation_time,
           w.wind_direction_10m AS wd, s.break_profile.break_orientation_deg + 180.0 AS ob
    FROM surf_spots s
    JOIN weather_hourly w ON w.spot_id = s.spot_id
    JOIN marine_hourly m ON m.spot_id = s.spot_id AND m.observation_time = w.observation_time
    WHERE s.break_profile IS NOT NULL
), o AS (
    SELECT *, CASE WHEN ob % 360 < 0 THEN (ob % 360 + 360) % 360 ELSE ob % 360 END AS offshore
    FROM a
), r AS (
    SELECT *, least(abs(wd - offshore), 360 - abs(wd - offshore)) AS rel FROM o
)
SELECT spot_id, observation_time, offshore AS offshore_wind_direction_deg,
       rel AS wind_relative_angle_deg,
       CASE WHEN wd IS NULL THEN 'UNKNOWN' WHEN rel <= 45 THEN 'OFFSHORE'
            WHEN rel <= 135 THEN 'CROSS_SHORE' ELSE 'ONSHORE' END AS wind_condition
FROM r
