"""Jobs of the tide cycle: hourly reduction, station hours, turning points,
as-of bounds, tide position and the last reliable tide hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tides
from .surf import SurfModel

KEY = ["spot_id", "observation_time"]


def hourly_tides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest sample of each station and UTC hour, relabelled to the hour."""
    return SurfModel(spark, data_dir).hourly_tides


def station_tide_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly tide rows of every station valid at the hour, with rate and phase."""
    return SurfModel(spark, data_dir).station_tides.select(
        "spot_id", "tide_station_id", "observation_time", "water_level_m",
        "tide_rate_m_per_hour", "tide_phase",
    )


def tide_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spot's turning points: the last trending hour before the rate changes sign."""
    return SurfModel(spark, data_dir).turning_points


def tide_bounds_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest turning point at or before each aligned hour and earliest strictly after."""
    m = SurfModel(spark, data_dir)
    hours = m.aligned.select(*KEY)
    return tides.with_tide_bounds(hours, m.turning_points).select(
        *KEY, "prev_turning_time", "prev_turning_level", "next_turning_time", "next_turning_level"
    )


def tide_position_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tide level placed between its turning levels and scored with the spot's curve."""
    m = SurfModel(spark, data_dir)
    return m.scored_hours.select(*KEY, "water_level_m", "tide_position", "tide_index")


def last_reliable_tide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest aligned hour of each spot whose tide index is known, over all history."""
    m = SurfModel(spark, data_dir)
    return m.scored_hours.groupBy("spot_id").agg(
        F.max(F.when(F.col("tide_index").isNotNull(), F.col("observation_time"))).alias(
            "last_reliable_tide_observation_time"
        )
    )
