SELECT spot_id, w.direction_type AS direction_type,
       max(w.direction_min_deg) FILTER (WHERE w.preference_level = 'PRIMARY') AS primary_min_deg,
       max(w.direction_max_deg) FILTER (WHERE w.preference_level = 'PRIMARY') AS primary_max_deg
FROM (SELECT spot_id, unnest(direction_windows) AS w FROM surf_spots)
WHERE w.direction_type IS NOT NULL
GROUP BY spot_id, w.direction_type
