WITH names AS (
    SELECT DISTINCT 'platform' AS origin, spot_name AS name FROM buoy_platforms WHERE spot_name IS NOT NULL
    UNION
    SELECT DISTINCT 'event' AS origin, spot_name AS name FROM heat_pages WHERE spot_name IS NOT NULL
), ids AS (SELECT spot_name, min(spot_id) AS spot_id FROM surf_spots GROUP BY spot_name)
SELECT n.origin, n.name, i.spot_id, i.spot_id IS NOT NULL AS matched
FROM names n LEFT JOIN ids i ON i.spot_name = n.name
