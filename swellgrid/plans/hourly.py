"""Jobs over aligned hours: each returns one per-hour result of the model.

Every job takes ``(spark, data_dir)`` and reads the raw tables of that
folder.  Aligned hours are the hours of a spot with a break profile that
have both a weather and a marine row; score jobs also need the spot's
parameter row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import conditions as cond
from ..operators import scoring
from .surf import SurfModel

KEY = ["spot_id", "observation_time"]


def aligned_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather and marine rows joined on the hour, with spot attributes."""
    m = SurfModel(spark, data_dir)
    return cond.align_feeds(m.geometry, m.weather, m.marine).select(
        "spot_id", "observation_time", "timezone", "break_orientation_deg",
        "wind_speed_kmh", "wind_direction_deg", "wind_gusts_kmh",
        "wave_height_m", "wave_period_s", "wave_direction_deg",
        "swell_height_m", "swell_period_s", "swell_direction_deg", "sea_surface_temperature_c",
    )


def wind_relative_angle_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offshore bearing, the wind's angle to it and the wind class per hour."""
    m = SurfModel(spark, data_dir)
    return m.aligned.select(
        *KEY, "offshore_wind_direction_deg", "wind_relative_angle_deg", "wind_condition"
    )


def swell_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest angular distance from the swell direction to any swell-window centre."""
    m = SurfModel(spark, data_dir)
    return m.aligned.select(*KEY, "swell_direction_alignment_deg")


def direction_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swell and wind directions of each aligned hour stacked as typed rows.

    ``unpivot`` keeps NULL directions as rows.
    """
    m = SurfModel(spark, data_dir)
    wide = m.aligned.select(
        *KEY,
        F.col("swell_direction_deg").alias("SWELL"),
        F.col("wind_direction_deg").alias("WIND"),
    )
    return wide.unpivot(KEY, ["SWELL", "WIND"], "direction_type", "direction_deg")


def primary_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary window bounds per spot and direction type.

    The bounds are the largest PRIMARY minimum and the largest PRIMARY
    maximum, taken independently; NULL when the type has only secondary
    windows.
    """
    m = SurfModel(spark, data_dir)
    w = m.raw.surf_spots.select("spot_id", F.inline_outer("direction_windows"))
    is_primary = F.col("preference_level") == "PRIMARY"
    return (
        w.where(F.col("direction_type").isNotNull())
        .groupBy("spot_id", "direction_type")
        .agg(
            F.max(F.when(is_primary, F.col("direction_min_deg"))).alias("primary_min_deg"),
            F.max(F.when(is_primary, F.col("direction_max_deg"))).alias("primary_max_deg"),
        )
    )


def direction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind and swell direction indices of every aligned hour (0 to 100)."""
    m = SurfModel(spark, data_dir)
    return scoring.with_direction_scores(m.aligned).select(
        *KEY, "wind_direction_index", "calculated_swell_direction_index"
    )


def _scored_aligned(m: SurfModel) -> DataFrame:
    """Aligned hours of spots with parameters, with direction, wind and swell scores."""
    df = scoring.attach_parameters(m.aligned, m.raw.spot_thresholds, m.profiles)
    df = scoring.with_direction_scores(df)
    df = scoring.with_wind_scores(df)
    return scoring.with_swell_scores(df)


def wind_speed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Falling piecewise-linear wind-speed score of every aligned hour."""
    return _scored_aligned(SurfModel(spark, data_dir)).select(*KEY, "wind_speed_index")


def wind_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind direction and speed blended into the wind index."""
    return _scored_aligned(SurfModel(spark, data_dir)).select(*KEY, "wind_base", "wind_index")


def swell_height_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_aligned(SurfModel(spark, data_dir)).select(*KEY, "swell_height_index")


def swell_period_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_aligned(SurfModel(spark, data_dir)).select(*KEY, "swell_period_index")


def size_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_aligned(SurfModel(spark, data_dir)).select(*KEY, "size_index")


def swell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_aligned(SurfModel(spark, data_dir)).select(*KEY, "swell_index")


def surf_index_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall surf index and quality band of every aligned hour with parameters."""
    m = SurfModel(spark, data_dir)
    return m.scored_hours.select(*KEY, "surf_index", "surf_quality_band")


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather hour in its spot's wall time and local date."""
    m = SurfModel(spark, data_dir)
    spots = m.raw.surf_spots.select("spot_id", "timezone")
    return cond.with_local_time(
        m.raw.weather_hourly.select(*KEY).join(spots, "spot_id", "inner")
    ).select(*KEY, "local_observation_time", "local_date")


def daylight_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daylight and surfable-light flags of every aligned hour."""
    m = SurfModel(spark, data_dir)
    df = cond.with_light_flags(cond.with_daylight(m.aligned, m.raw.daylight_days))
    return df.select(*KEY, "is_daylight", "is_surfable_light")


def spot_day_slice(
    spark: SparkSession, data_dir: str, spot_id: int = 1, local_date: str = "2026-11-08"
) -> DataFrame:
    """Aligned surfable-light hours of one spot on one local date, in local order.

    The spot filter is applied to the raw scans, so Parquet row groups of
    other spots are skipped.
    """
    m = SurfModel(spark, data_dir)
    one = F.col("spot_id") == F.lit(spot_id)
    aligned = cond.with_local_time(
        cond.align_feeds(m.geometry.where(one), m.weather.where(one), m.marine.where(one))
    ).where(F.col("local_date") == F.lit(local_date).cast("date"))
    lit = cond.with_light_flags(cond.with_daylight(aligned, m.raw.daylight_days.where(one)))
    return (
        lit.where("is_surfable_light")
        .select(
            "observation_time", "local_observation_time", "wind_speed_kmh", "swell_height_m",
            "swell_period_s",
        )
        .orderBy("local_observation_time", "observation_time")
    )


def with_labels(hours: DataFrame) -> DataFrame:
    """Display text of scored hours.

    Title-case wind class, long English local date, and the wind index
    rounded half to even ('No data' when unknown).
    """
    return hours.select(
        *KEY,
        F.initcap(F.replace(F.col("wind_condition"), F.lit("_"), F.lit(" "))).alias("wind_label"),
        F.date_format(F.col("local_date"), "EEEE d MMMM yyyy").alias("date_label"),
        F.coalesce(
            F.bround(F.col("wind_index"), 0).cast("long").cast("string"), F.lit("No data")
        ).alias("wind_index_label"),
    )


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of each aligned hour of a spot with parameters."""
    return with_labels(_scored_aligned(SurfModel(spark, data_dir)))
