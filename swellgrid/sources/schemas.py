"""Declared schemas of the raw tables.

Every raw table is read with an explicit schema so a drifting file fails at
the scan instead of silently changing types downstream.  Timestamps are UTC
instants; ``observation_date`` is a local calendar date.
"""

from __future__ import annotations

DIRECTION_WINDOW = (
    "STRUCT<direction_type: STRING, direction_min_deg: DOUBLE, direction_max_deg: DOUBLE, "
    "preference_level: STRING, source: STRING>"
)

BREAK_PROFILE = (
    "STRUCT<break_type: STRING, break_orientation_deg: DOUBLE, tide_preference: STRING, "
    "preferred_period_min_s: DOUBLE, difficulty: STRING, source: STRING>"
)

SURF_SPOTS = (
    "spot_id BIGINT, spot_name STRING, country STRING, region STRING, latitude DOUBLE, "
    f"longitude DOUBLE, timezone STRING, break_profile {BREAK_PROFILE}, "
    f"direction_windows ARRAY<{DIRECTION_WINDOW}>"
)

# Scoring parameters, one row per spot.
THRESHOLD_COLUMNS = [
    "period_too_short_s", "period_optimal_min_s", "period_optimal_max_s", "period_too_long_s",
    "period_very_good_min_s", "period_very_good_max_s",
    "period_p25_s", "period_median_s", "period_p75_s", "period_p90_s",
    "wind_optimal_max_kmh", "wind_very_good_max_kmh", "wind_good_max_kmh", "wind_poor_max_kmh",
    "wind_extreme_kmh",
    "swell_height_low_max_m", "swell_height_good_min_m", "swell_height_optimal_min_m",
    "swell_height_optimal_max_m", "swell_height_large_min_m", "swell_height_extreme_min_m",
    "size_too_small_max_m", "size_ideal_min_m", "size_ideal_max_m", "size_large_min_m",
    "size_extreme_min_m",
    "tide_low_score", "tide_low_mid_score", "tide_mid_score", "tide_high_mid_score",
    "tide_high_score",
]

SPOT_THRESHOLDS = (
    "spot_id BIGINT, "
    + ", ".join(f"{c} DOUBLE" for c in THRESHOLD_COLUMNS)
    + ", source STRING, parameter_status STRING, tide_score_source STRING, "
    "tide_parameter_status STRING"
)

WEATHER_VARIABLES = [
    "temperature_2m", "apparent_temperature", "dew_point_2m", "relative_humidity_2m",
    "precipitation", "rain", "showers", "snowfall", "weather_code", "cloud_cover",
    "cloud_cover_low", "cloud_cover_mid", "cloud_cover_high", "wind_speed_10m",
    "wind_direction_10m", "wind_gusts_10m", "pressure_msl", "surface_pressure", "visibility",
]

WEATHER_HOURLY = (
    "id BIGINT, spot_id BIGINT, observation_time TIMESTAMP, latitude DOUBLE, longitude DOUBLE, "
    "elevation DOUBLE, "
    + ", ".join(
        f"{v} INT" if v == "weather_code" else f"{v} DOUBLE" for v in WEATHER_VARIABLES
    )
    + ", ingested_at TIMESTAMP"
)

MARINE_VARIABLES = [
    "wave_height", "wave_direction", "wave_period", "wave_peak_period",
    "wind_wave_height", "wind_wave_direction", "wind_wave_period", "wind_wave_peak_period",
    "swell_wave_height", "swell_wave_direction", "swell_wave_period", "swell_wave_peak_period",
    "sea_surface_temperature", "sea_level_height_msl", "ocean_current_velocity",
    "ocean_current_direction",
]

MARINE_HOURLY = (
    "id BIGINT, spot_id BIGINT, observation_time TIMESTAMP, latitude DOUBLE, longitude DOUBLE, "
    "elevation DOUBLE, "
    + ", ".join(f"{v} DOUBLE" for v in MARINE_VARIABLES)
    + ", ingested_at TIMESTAMP"
)

FORECAST_VARIABLES = [
    "temperature_2m", "wind_speed_10m", "wind_direction_10m", "wind_gusts_10m",
    "precipitation", "cloud_cover",
]

FORECAST_VINTAGES = (
    "id BIGINT, spot_id BIGINT, observation_time TIMESTAMP, forecast_horizon_days INT, "
    "latitude DOUBLE, longitude DOUBLE, "
    + ", ".join(f"{v} DOUBLE" for v in FORECAST_VARIABLES)
    + ", ingested_at TIMESTAMP"
)

LIGHT_INSTANTS = [
    "sunrise", "sunset", "dawn", "dusk", "first_light", "last_light",
    "civil_twilight_begin", "civil_twilight_end",
]

DAYLIGHT_DAYS = (
    "id BIGINT, spot_id BIGINT, observation_date DATE, timezone STRING, utc_offset STRING, "
    "latitude DOUBLE, longitude DOUBLE, "
    + ", ".join(f"{c} TIMESTAMP" for c in LIGHT_INSTANTS)
    + ", day_length_seconds INT, ingested_at TIMESTAMP"
)

TIDE_STATIONS = (
    "tide_station_id STRING, spot_id BIGINT, station_name STRING, latitude DOUBLE, "
    "longitude DOUBLE, distance_to_spot_km DOUBLE, source STRING, license STRING, "
    "commercial_use BOOLEAN, station_type STRING, timezone STRING, chart_datum STRING, "
    "datums_source STRING, is_active BOOLEAN, valid_from TIMESTAMP, valid_to TIMESTAMP, "
    "ingested_at TIMESTAMP"
)

TIDE_SAMPLES = (
    "id BIGINT, tide_station_id STRING, observation_time TIMESTAMP, water_level_m DOUBLE, "
    "datum STRING, units STRING, ingested_at TIMESTAMP"
)

BUOY_PLATFORMS = "platform_id STRING, spot_name STRING, variables ARRAY<STRING>"

BUOY_READINGS = (
    "platform_id STRING, time STRING, latitude DOUBLE, longitude DOUBLE, variable STRING, "
    "value DOUBLE, value_qc INT, institution STRING, doi STRING, product_doi STRING"
)

HEAT_PAGES = (
    "event_id STRING, event_name STRING, event_year INT, spot_name STRING, tour STRING, "
    "url STRING, fetched_at TIMESTAMP, html STRING"
)

FEED_PAYLOADS = (
    "landing_file STRING, provider STRING, item_key STRING, fetched_at TIMESTAMP, payload STRING"
)

RAW_SCHEMAS = {
    "surf_spots": SURF_SPOTS,
    "spot_thresholds": SPOT_THRESHOLDS,
    "weather_hourly": WEATHER_HOURLY,
    "marine_hourly": MARINE_HOURLY,
    "forecast_vintages": FORECAST_VINTAGES,
    "daylight_days": DAYLIGHT_DAYS,
    "tide_stations": TIDE_STATIONS,
    "tide_samples": TIDE_SAMPLES,
    "buoy_platforms": BUOY_PLATFORMS,
    "buoy_readings": BUOY_READINGS,
    "heat_pages": HEAT_PAGES,
    "feed_payloads": FEED_PAYLOADS,
}
