SELECT spot_id, w.direction_type, w.direction_min_deg, w.direction_max_deg,
       w.preference_level, w.source
FROM (SELECT spot_id, unnest(direction_windows) AS w FROM surf_spots)
