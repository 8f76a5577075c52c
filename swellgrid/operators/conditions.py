"""Hourly conditions: feed alignment, wind class, swell alignment, local time
and daylight flags.

Weather and marine rows are joined on ``(spot_id, observation_time)``.  Both
sides are hash-partitioned on ``spot_id`` first: that partitioning satisfies
the join and every later per-spot window (tide rate, turning points, as-of
bounds), so the whole conditions model costs one shuffle of each feed.  A
spot's hourly series is bounded by calendar time (24 rows a day), so a
per-spot partition never grows with the number of spots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import angles
from ..functions.timefns import local_wall_time

WEATHER_CONDITION_COLUMNS = [
    "air_temperature_c", "precipitation_mm", "cloud_cover_pct", "visibility_m",
    "wind_speed_kmh", "wind_direction_deg", "wind_gusts_kmh",
]

MARINE_CONDITION_COLUMNS = [
    "wave_height_m", "wave_direction_deg", "wave_period_s", "wave_peak_period_s",
    "wind_wave_height_m", "wind_wave_direction_deg", "wind_wave_period_s",
    "wind_wave_peak_period_s", "swell_height_m", "swell_direction_deg", "swell_period_s",
    "swell_peak_period_s", "sea_surface_temperature_c",
]

# Columns of the conditions model, in published order.
CONDITION_COLUMNS = (
    ["spot_id", "spot_name", "timezone", "observation_time"]
    + WEATHER_CONDITION_COLUMNS
    + ["break_orientation_deg"]
    + MARINE_CONDITION_COLUMNS
    + ["offshore_wind_direction_deg", "wind_relative_angle_deg", "wind_condition",
       "swell_direction_alignment_deg", "local_observation_time", "local_date",
       "water_level_m", "tide_rate_m_per_hour", "tide_phase",
       "first_light", "sunrise", "sunset", "last_light",
       "first_light_local", "sunrise_local", "sunset_local", "last_light_local",
       "is_daylight", "is_surfable_light"]
)

# Per-spot helper columns carried alongside the hours until scoring ends.
GEOMETRY_COLUMNS = ["swell_geometry", "wind_geometry", "swell_centres"]


def spot_geometry(profiles: DataFrame) -> DataFrame:
    """Spot attributes plus direction-window geometry, computed once per spot."""
    w = F.col("direction_windows")
    return profiles.select(
        "spot_id",
        "spot_name",
        "timezone",
        "break_orientation_deg",
        angles.direction_geometry(w, "SWELL").alias("swell_geometry"),
        angles.direction_geometry(w, "WIND").alias("wind_geometry"),
        angles.swell_window_centres(w).alias("swell_centres"),
    )


def align_feeds(spots: DataFrame, weather: DataFrame, marine: DataFrame) -> DataFrame:
    """Inner-join spot geometry, staged weather and staged marine on the hour.

    An hour missing from either feed has no row; repeated keys multiply.
    """
    w = weather.select("spot_id", "observation_time", *WEATHER_CONDITION_COLUMNS).repartition(
        "spot_id"
    )
    m = marine.select("spot_id", "observation_time", *MARINE_CONDITION_COLUMNS).repartition(
        "spot_id"
    )
    hours = w.join(m, ["spot_id", "observation_time"], "inner")
    return hours.join(spots, "spot_id", "inner").select(
        "spot_id", "spot_name", "timezone", "observation_time",
        *WEATHER_CONDITION_COLUMNS, "break_orientation_deg", *MARINE_CONDITION_COLUMNS,
        *GEOMETRY_COLUMNS,
    )


def with_wind_relation(df: DataFrame) -> DataFrame:
    """Offshore bearing, the wind's angle to it and the wind class."""
    offshore = angles.offshore_bearing(F.col("break_orientation_deg"))
    rel = angles.circular_distance(F.col("wind_direction_deg"), F.col("offshore_wind_direction_deg"))
    with_offshore = df.withColumn("offshore_wind_direction_deg", offshore)
    with_rel = with_offshore.withColumn("wind_relative_angle_deg", rel)
    return with_rel.withColumn(
        "wind_condition",
        angles.wind_condition(F.col("wind_direction_deg"), F.col("wind_relative_angle_deg")),
    )


def with_swell_alignment(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "swell_direction_alignment_deg",
        angles.swell_alignment(F.col("swell_direction_deg"), F.col("swell_centres")),
    )


def with_local_time(df: DataFrame) -> DataFrame:
    local = local_wall_time(F.col("observation_time"), F.col("timezone"))
    return df.withColumn("local_observation_time", local).withColumn(
        "local_date", F.to_date(F.col("local_observation_time"))
    )


def with_tides(df: DataFrame, station_tides: DataFrame) -> DataFrame:
    """Left-join the spot's hourly tide row (level, rate, phase) on the hour.

    Where two station windows overlap, the station that opened last gives
    the hour's tide, so the conditions keep one row per spot and hour.
    """
    from .tides import one_row_per_spot_hour

    t = one_row_per_spot_hour(station_tides).select(
        "spot_id", "observation_time", "water_level_m", "tide_rate_m_per_hour", "tide_phase"
    )
    return df.join(t, ["spot_id", "observation_time"], "left")


def with_daylight(df: DataFrame, daylight: DataFrame) -> DataFrame:
    """Left-join the daylight row of the hour's local date and localise its bounds."""
    d = daylight.select(
        "spot_id",
        F.col("observation_date").alias("local_date"),
        "first_light", "sunrise", "sunset", "last_light",
    )
    out = df.join(d, ["spot_id", "local_date"], "left")
    return out.withColumns(
        {
            f"{c}_local": local_wall_time(F.col(c), F.col("timezone"))
            for c in ["first_light", "sunrise", "sunset", "last_light"]
        }
    )


def with_light_flags(df: DataFrame) -> DataFrame:
    """Daylight (sunrise to sunset) and surfable light (first to last light),
    inclusive, on wall time; unknown is false."""
    t = F.col("local_observation_time")
    return df.withColumns(
        {
            "is_daylight": F.coalesce(
                (t >= F.col("sunrise_local")) & (t <= F.col("sunset_local")), F.lit(False)
            ),
            "is_surfable_light": F.coalesce(
                (t >= F.col("first_light_local")) & (t <= F.col("last_light_local")), F.lit(False)
            ),
        }
    )


def surf_conditions(
    spots: DataFrame,
    weather: DataFrame,
    marine: DataFrame,
    station_tides: DataFrame,
    daylight: DataFrame,
    keep_geometry: bool = False,
) -> DataFrame:
    """The 44-column hourly conditions model.

    ``spots`` is the output of :func:`spot_geometry`; ``weather`` and
    ``marine`` are staged feeds; ``station_tides`` comes from
    ``tides.station_tide_hours``.  With ``keep_geometry`` the per-spot window
    geometry rides along for scoring.
    """
    df = align_feeds(spots, weather, marine)
    df = with_wind_relation(df)
    df = with_swell_alignment(df)
    df = with_local_time(df)
    df = with_tides(df, station_tides)
    df = with_daylight(df, daylight)
    df = with_light_flags(df)
    cols = CONDITION_COLUMNS + (GEOMETRY_COLUMNS if keep_geometry else [])
    return df.select(*cols)
