SELECT spot_id, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_count
FROM tide_stations GROUP BY spot_id
HAVING count(*) FILTER (WHERE is_active) <> 1
