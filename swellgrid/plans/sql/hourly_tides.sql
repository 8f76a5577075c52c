SELECT tide_station_id, timezone('UTC', date_trunc('hour', observation_time)) AS observation_time,
       water_level_m, datum, units
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY tide_station_id, date_trunc('hour', observation_time)
        ORDER BY observation_time, id) AS rn
    FROM tide_samples
)
WHERE rn = 1
