"""Staging views: raw tables under unit-suffixed names.

Staging only renames and selects.  It never casts, filters or converts a
value, so a staged table has exactly the rows and values of its raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Provider variable name -> staging name, for the hourly weather feed.
WEATHER_RENAMES = {
    "temperature_2m": "air_temperature_c",
    "apparent_temperature": "apparent_temperature_c",
    "dew_point_2m": "dew_point_c",
    "relative_humidity_2m": "relative_humidity_pct",
    "precipitation": "precipitation_mm",
    "rain": "rain_mm",
    "showers": "showers_mm",
    "snowfall": "snowfall_cm",
    "cloud_cover": "cloud_cover_pct",
    "cloud_cover_low": "cloud_cover_low_pct",
    "cloud_cover_mid": "cloud_cover_mid_pct",
    "cloud_cover_high": "cloud_cover_high_pct",
    "wind_speed_10m": "wind_speed_kmh",
    "wind_direction_10m": "wind_direction_deg",
    "wind_gusts_10m": "wind_gusts_kmh",
    "pressure_msl": "pressure_msl_hpa",
    "surface_pressure": "surface_pressure_hpa",
    "visibility": "visibility_m",
}

# Provider variable name -> staging name, for the hourly marine feed.
MARINE_RENAMES = {
    "wave_height": "wave_height_m",
    "wave_direction": "wave_direction_deg",
    "wave_period": "wave_period_s",
    "wave_peak_period": "wave_peak_period_s",
    "wind_wave_height": "wind_wave_height_m",
    "wind_wave_direction": "wind_wave_direction_deg",
    "wind_wave_period": "wind_wave_period_s",
    "wind_wave_peak_period": "wind_wave_peak_period_s",
    "swell_wave_height": "swell_height_m",
    "swell_wave_direction": "swell_direction_deg",
    "swell_wave_period": "swell_period_s",
    "swell_wave_peak_period": "swell_peak_period_s",
    "sea_surface_temperature": "sea_surface_temperature_c",
    "ocean_current_velocity": "ocean_current_velocity_ms",
    "ocean_current_direction": "ocean_current_direction_deg",
}


def rename_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Select every column, renaming those in ``renames``; order is kept."""
    return df.select([F.col(c).alias(renames.get(c, c)) for c in df.columns])


def stage_weather(weather: DataFrame) -> DataFrame:
    return rename_columns(weather, WEATHER_RENAMES)


def stage_marine(marine: DataFrame) -> DataFrame:
    return rename_columns(marine, MARINE_RENAMES)


def stage_forecast(vintages: DataFrame) -> DataFrame:
    return rename_columns(vintages, WEATHER_RENAMES)


def stage_weather_archive(archive: DataFrame) -> DataFrame:
    return rename_columns(archive, WEATHER_RENAMES)


def stage_marine_archive(archive: DataFrame) -> DataFrame:
    return rename_columns(archive, MARINE_RENAMES)


def spot_profiles(spots: DataFrame) -> DataFrame:
    """Spots that carry a break profile, with its fields as columns.

    Spots without a profile cannot be scored (no break orientation), so every
    conditions model starts from this inner selection.
    """
    return spots.where(F.col("break_profile").isNotNull()).select(
        "spot_id",
        "spot_name",
        "country",
        "region",
        "latitude",
        "longitude",
        "timezone",
        F.col("break_profile.break_type").alias("break_type"),
        F.col("break_profile.break_orientation_deg").alias("break_orientation_deg"),
        F.col("break_profile.tide_preference").alias("tide_preference"),
        F.col("break_profile.preferred_period_min_s").alias("preferred_period_min_s"),
        F.col("break_profile.difficulty").alias("difficulty"),
        "direction_windows",
    )
