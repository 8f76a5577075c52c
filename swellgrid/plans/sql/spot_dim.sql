SELECT spot_id, spot_name, country, region, latitude, longitude, timezone,
       break_profile.break_type AS break_type,
       break_profile.break_orientation_deg AS break_orientation_deg,
       break_profile.tide_preference AS tide_preference,
       break_profile.preferred_period_min_s AS preferred_period_min_s,
       break_profile.difficulty AS difficulty
FROM surf_spots
WHERE break_profile IS NOT NULL
