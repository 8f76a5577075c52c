"""Advice for surfers, and how far it can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import angles, curves
from ..operators import scoring
from ..session import prepare_session
from ..sources import buoys
from ..sources.tables import RawTables
from .registry import load_buoys
from .reviews import buoy_pairs
from .surf import HOUR_KEY, SurfModel

#: Where the GOOD band begins.
GOOD_INDEX = 50.0
#: Pairs of buoy and feed that a spot's own correction must outweigh.
PRIOR_PAIRS = 24


# -- good hours ---------------------------------------------------------------

def runs_of_good_hours(hours: DataFrame, min_index: float = GOOD_INDEX) -> DataFrame:
    """Every unbroken stretch of surfable hours whose index reaches ``min_index``.

    ``hours`` has ``spot_id``, ``observation_time``, ``local_observation_time``,
    ``is_surfable_light`` and ``surf_index``.  An hour given twice counts once,
    with its higher index.
    """
    index = F.round("surf_index", 6)
    good = hours.where(F.col("is_surfable_light") & (index >= min_index)).groupBy(*HOUR_KEY).agg(
        F.max(index).alias("surf_index"), F.min("local_observation_time").alias("local_observation_time"))
    # Hours of one run, less their place among the spot's hours, give one number.
    seconds = F.unix_timestamp("observation_time")
    past_hour = seconds % 3600
    place = F.row_number().over(Window.partitionBy("spot_id", past_hour).orderBy("observation_time"))
    runs = good.withColumn("run", seconds - 3600 * place).groupBy("spot_id", "run").agg(
        F.min("observation_time").alias("start_time"), F.min_by("local_observation_time", "observation_time").alias("local_start_time"),
        (F.max("observation_time") + F.expr("INTERVAL 1 HOUR")).alias("end_time"), F.count("*").alias("hours"),
        F.avg("surf_index").alias("mean_index"), F.max("surf_index").alias("best_index"),
        F.min_by("observation_time", F.struct(-F.col("surf_index"), "observation_time")).alias("best_time"))
    return runs.drop("run")


def surf_windows(spark: SparkSession, data_dir: str, min_index: float = GOOD_INDEX) -> DataFrame:
    """When to go surfing at each spot, and for how long."""
    return runs_of_good_hours(SurfModel(spark, data_dir).scored_hours, min_index)


# -- trust in the best hour ---------------------------------------------------

def replayed_with(hours: DataFrame, vintages: DataFrame) -> DataFrame:
    """The index and band that each hour would have had with the wind of each older forecast.

    ``hours`` are scored ones with the inputs of the wind score.  Adds
    ``forecast_horizon_days``, ``replayed_index`` and ``replayed_band``.
    """
    winds = vintages.where(F.col("wind_speed_10m").isNotNull() & F.col("wind_direction_10m").isNotNull()).select(
        *HOUR_KEY, "forecast_horizon_days", F.col("wind_speed_10m").alias("_speed"), F.col("wind_direction_10m").alias("_from"))
    preferred = angles.preferred_direction_score(F.col("_from"), F.col("wind_geometry"))
    direction = angles.direction_index(F.col("_from"), F.col("_preferred"), scoring.WIND_DIRECTION_DEFAULT)
    speed = curves.wind_speed_index(F.col("_speed"), curves.threshold_columns())
    swell, wind, tide = F.col("swell_index"), F.col("_wind"), F.col("tide_index")
    return (hours.join(winds, HOUR_KEY).withColumn("_preferred", preferred).withColumns({"_direction": direction, "_pace": speed})
            .withColumn("_wind", curves.wind_index(F.col("_direction"), F.col("_pace")))
            .withColumn("replayed_index", curves.surf_index(swell, wind, tide))
            .withColumn("replayed_band", curves.quality_band(F.col("replayed_index"), swell, wind, tide)))


def trust_by_horizon(replayed: DataFrame) -> DataFrame:
    """What following the best hour of an older forecast would have cost, by spot and horizon.

    A day's loss is its best index less that of the hour which the older
    forecast advised; both picks go to the earliest hour on ties.
    """
    known = replayed.where(F.col("surf_index").isNotNull() & F.col("replayed_index").isNotNull()).select(
        "spot_id", "forecast_horizon_days", "local_date", "observation_time", F.round("surf_index", 6).alias("index"),
        F.round("replayed_index", 6).alias("replayed"), F.col("surf_quality_band").eqNullSafe(F.col("replayed_band")).alias("same_band"))
    days = known.groupBy("spot_id", "forecast_horizon_days", "local_date").agg(
        (F.max("index") - F.min_by("index", F.struct(-F.col("replayed"), "observation_time"))).alias("loss"),
        F.count("*").alias("hours"), F.count_if("same_band").alias("same_hours"))
    return days.groupBy("spot_id", "forecast_horizon_days").agg(
        F.count("*").alias("days"), F.count_if(F.col("loss") == 0).alias("right_days"), F.avg("loss").alias("mean_loss"),
        F.max("loss").alias("max_loss"), (F.sum("same_hours") / F.sum("hours")).alias("same_band_share"))


def forecast_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the best-hour advice can be trusted one to seven days ahead."""
    m = SurfModel(spark, data_dir)
    wind = [c for c in scoring.PARAMETER_COLUMNS if c.startswith("wind_")]
    hours = m.scored_with_inputs.where("is_surfable_light AND surf_index IS NOT NULL").select(
        *HOUR_KEY, "local_date", "wind_geometry", *wind, "swell_index", "tide_index", "surf_index", "surf_quality_band")
    return trust_by_horizon(replayed_with(hours, m.raw.forecast_vintages))


# -- wave heights -------------------------------------------------------------

def height_corrections(pairs: DataFrame, prior_pairs: int = PRIOR_PAIRS) -> DataFrame:
    """A straight line from feed to buoy heights for every spot with pairs.

    ``pairs`` has ``spot_id``, ``feed`` and ``buoy``.  The line is drawn
    towards leaving heights as they are, as strongly as that many pairs would,
    so a few readings change little.  ``low`` and ``high`` bound what was seen.
    """
    x, y = F.col("mean_feed"), F.col("mean_buoy")
    sums = pairs.groupBy("spot_id").agg(
        F.count("*").alias("n"), F.avg("feed").alias("mean_feed"), F.avg("buoy").alias("mean_buoy"), F.var_pop("feed").alias("spread"),
        F.covar_pop("feed", "buoy").alias("shared"), F.min("feed").alias("low"), F.max("feed").alias("high"))
    weight = F.col("n") / (F.col("n") + prior_pairs)
    slope = F.when(F.col("spread") > 1e-9, weight * F.col("shared") / F.col("spread") + 1 - weight).otherwise(F.lit(1.0))
    return sums.select("spot_id", x.alias("mean_feed"), (x + weight * (y - x)).alias("level"), slope.alias("slope"), "low", "high")


def with_corrected_heights(marine: DataFrame, corrections: DataFrame) -> DataFrame:
    """Heights of the feed as they are and corrected, to the millimetre and never below zero.

    Spots without a correction keep theirs.  Beyond the heights that a
    correction was learnt from, it stays as large as at their edge.
    """
    height = F.col("wave_height")
    seen = F.least(F.greatest(height, "low"), "high")
    line = F.col("level") + F.col("slope") * (seen - F.col("mean_feed")) + height - seen
    corrected = F.round(F.greatest(F.coalesce(line, height), F.lit(0.0)), 3)
    return marine.join(corrections, "spot_id", "left").select(
        *HOUR_KEY, height.alias("wave_height_m"), F.when(height.isNotNull() & ~F.isnan(height), corrected).alias("corrected_wave_height_m"))


def correct_wave_height(spark: SparkSession, data_dir: str, cutoff: str = "2026-11-07") -> DataFrame:
    """Wave heights from the cutoff (UTC) on, corrected by what the buoys showed before it."""
    prepare_session(spark)
    raw = RawTables(spark, data_dir)
    start = F.lit(cutoff).cast("timestamp")
    pivot = buoys.buoy_pivot(load_buoys(raw).rows.where(F.col("observation_time") < start))
    pairs = buoy_pairs(pivot, raw.marine_hourly).where("measure = 'wave_height'")
    return with_corrected_heights(raw.marine_hourly.where(F.col("observation_time") >= start), height_corrections(pairs))
