"""Jobs of the published marts and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare_session
from ..sources.tables import RawTables
from .surf import DEFAULT_AS_OF, SurfModel


def surf_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 44-column hourly conditions model."""
    return SurfModel(spark, data_dir).conditions


def expected_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hours from local midnight between first and last light, per spot-day."""
    return SurfModel(spark, data_dir).expected_hours


def complete_days(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Spot-days of the publish week whose every expected lit hour is fully scored."""
    return SurfModel(spark, data_dir, as_of).complete_days


def hourly_mart(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Scored lit hours of complete days in the week after ``as_of``."""
    return SurfModel(spark, data_dir, as_of).hourly_mart


def daily_mart(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly mart rolled up to one row per spot and local date."""
    return SurfModel(spark, data_dir, as_of).daily_mart


def best_hour_week(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The best hour and its surf index at each spot on each complete day of the week."""
    return SurfModel(spark, data_dir, as_of).daily_mart.select(
        "spot_id", "spot_name", "local_date", "best_hour", "best_surf_index",
        "surf_index_avg", "surf_quality_band",
    )


def spot_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spots with their break characteristics; spots without a profile are dropped."""
    m = SurfModel(spark, data_dir)
    return m.profiles.select(
        "spot_id", "spot_name", "country", "region", "latitude", "longitude", "timezone",
        "break_type", "break_orientation_deg", "tide_preference", "preferred_period_min_s",
        "difficulty",
    )


def direction_preference_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spot's direction windows, one row per window, unchanged."""
    prepare_session(spark)
    spots = RawTables(spark, data_dir).surf_spots
    return spots.select("spot_id", F.inline("direction_windows")).select(
        "spot_id", "direction_type", "direction_min_deg", "direction_max_deg",
        "preference_level", "source",
    )
